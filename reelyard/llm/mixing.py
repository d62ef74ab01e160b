"""Mix sources to target weights with Efraimidis-Spirakis sampling, using only DataFrame functions.

Each source's target is first filled with full epochs. For the remainder, every document gets an exponentially
distributed key divided by its quality weight, and documents are selected in key order until the target is met. This is
weighted sampling without replacement, and it reduces to one cutoff key per source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    ln,
    nanvl,
    octet_length,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reelyard.llm.words import word_count
from reelyard.operators.joins import broadcast_if_small
from reelyard.operators.lineage import materialize, materialize_with_metrics, stored
from reelyard.operators.ranking import add_row_numbers, running_totals

MIN_QUALITY_WEIGHT = 1e-6
UNIFORM_STEPS = 1 << 52


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    `weights` is either a mapping by source name, where unlisted sources get weight 0, or a sequence cycled over the
    sources in code point order, nulls last. The target word count is `budget` times that of the corpus. Each source is
    capped at `max_epochs` times its own word count; any shortfall is redistributed to the others by weight.
    """

    weights: Sequence[float] | Mapping[str | None, float]
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def compute_sample_counts(
    docs: DataFrame, config: MixConfig, quality: Column
) -> DataFrame:
    """Compute how many times each document (`doc_id`, `text`, `source`) is sampled, favouring higher `quality`.

    Returns each row's `doc_id`, `size` in words, its source's `source_size` and `target`, the sampled word count
    `taken` and the number of `copies`. Documents are never split, so a source may miss its target by up to half a
    document.

    Null text counts as zero words, and a null source is treated as its own source. Null, NaN or non-positive quality is
    clamped to `MIN_QUALITY_WEIGHT`. Rows with the same id, text, source and quality are sampled as one document and get
    the same count. Sampling is deterministic given the content and seed. Other columns are ignored. Empty input returns
    an empty DataFrame.
    """
    keyed_df = stored(docs.select("doc_id", *_build_sampling_columns(config, quality)))
    return _with_copy_counts(
        keyed_df, _compute_source_quotas(keyed_df, config)
    ).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def mix_documents(docs: DataFrame, config: MixConfig, quality: Column) -> DataFrame:
    """Return the rows of `docs` unchanged, each repeated the number of times given by `compute_sample_counts`."""
    quotas_df = _compute_source_quotas(
        stored(docs.select(*_build_sampling_columns(config, quality))), config
    )
    counts_df = _with_copy_counts(
        docs.select(
            struct("*").alias("row"), *_build_sampling_columns(config, quality)
        ),
        quotas_df,
    )
    return counts_df.select(inline(array_repeat("row", col("copies"))))


def prose_ratio(text: Column) -> Column:
    """Return a heuristic quality weight: the fraction of characters that are not ASCII digits or symbols."""
    return 1 - try_divide(
        regexp_count(text, lit(r"[\p{Punct}0-9&&[^.,']]")), length(text)
    )


def _build_sampling_columns(config: MixConfig, quality: Column) -> list[Column]:
    hash_bucket = pmod(xxhash64(lit(config.seed), "doc_id", "text"), lit(UNIFORM_STEPS))
    weight = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(MIN_QUALITY_WEIGHT))
    return [
        _source_key(col("source")).alias("source"),
        word_count(col("text")).alias("size"),
        (-ln((hash_bucket + 0.5) / UNIFORM_STEPS) / weight).alias("key"),
    ]


def _source_key(source: Column) -> Column:
    """Build a non-null join key that preserves the source's sort order, nulls last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1"))


def _compute_source_targets(keyed_df: DataFrame, config: MixConfig) -> DataFrame:
    sources_df = keyed_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    if isinstance(config.weights, Mapping):
        source_weights = [
            (_source_key(lit(name)), lit(float(weight)))
            for name, weight in config.weights.items()
        ]
        weight = coalesce(
            *(when(col("source") == name, weight) for name, weight in source_weights),
            lit(0.0)
        )
    else:
        sources_df = add_row_numbers(sources_df, ["source"], "place")
        weight = lit([float(weight) for weight in config.weights])[
            (col("place") - 1) % len(config.weights)
        ]
    max_words = (col("source_size") * float(config.max_epochs)).alias("ceiling")
    sources_df, metrics = materialize_with_metrics(
        sources_df.select("source", "source_size", weight.alias("weight"), max_words),
        words=coalesce(F.sum("source_size"), lit(0)),
        ceilings=coalesce(F.sum(when(col("weight") > 0, col("ceiling"))), lit(0.0)),
    )

    # The capped sources are those with the lowest ceiling-to-weight ratio. Assuming too many or too few are capped
    # underestimates the words per unit weight left for the rest, so the maximum over all splits is the correct value.
    cap_ratio_desc = [desc(col("ceiling") / col("weight")), "source"]
    uncapped_totals_df = running_totals(
        sources_df.where("weight > 0"),
        [],
        cap_ratio_desc,
        open_weight=col("weight"),
        open_ceilings=col("ceiling"),
    )
    remaining_budget = config.budget * metrics["words"] - (
        metrics["ceilings"] - col("open_ceilings")
    )
    words_per_weight = (
        uncapped_totals_df.agg(F.max(remaining_budget / col("open_weight"))).first()[0]
        or 0.0
    )
    target = least("ceiling", col("weight") * words_per_weight)
    return sources_df.select("source", "source_size", target.alias("target"))


def _compute_source_quotas(keyed_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target, full `epochs`, and the `cutoff` key up to which documents get one extra copy."""
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    sources_df, metrics = materialize_with_metrics(
        _compute_source_targets(keyed_df, config).withColumn("epochs", epochs),
        row_count=count("*"),
        text_bytes=coalesce(F.sum(octet_length("source")), lit(0)),
    )
    key_sizes_df = keyed_df.groupBy("source", "key").agg(F.sum("size").alias("size"))
    cutoffs_df = (
        running_totals(key_sizes_df, ["source"], ["key"], words=col("size"))
        .join(broadcast_if_small(sources_df, **metrics), "source")
        .where("words - size / 2 < target - epochs * source_size")
        .groupBy("source")
        .agg(F.max("key").alias("cutoff"))
    )
    return broadcast_if_small(
        materialize(sources_df.join(cutoffs_df, "source", "left")), **metrics
    )


def _with_copy_counts(keyed_df: DataFrame, quotas_df: DataFrame) -> DataFrame:
    return keyed_df.join(quotas_df, "source").withColumn(
        "copies", expr("epochs + if(key <= cutoff, 1, 0)")
    )
