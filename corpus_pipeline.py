"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output and the input directory. All stages except the last
preserve the input schema, and every stage returns an empty result for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelyard.llm.corpus import (
    MIN_QUALITY_SCORE,
    MIX_CONFIG,
    SEQUENCE_END_ID,
    SEQUENCE_TOKENS,
    load_encoder,
    read_table,
)
from reelyard.llm.jaccard import drop_near_duplicates
from reelyard.llm.language import LanguageModel
from reelyard.llm.mixing import mix_documents, prose_ratio
from reelyard.llm.packing import pack
from reelyard.llm.quality import QualityModel, compute_text_statistics
from reelyard.operators.lineage import compute_and_store

# A confidence of 0.5 means a tie between two languages.
MIN_LANGUAGE_CONFIDENCE = 0.55


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the `labels` table and drop documents with a low score or null or empty text."""
    statistics = compute_text_statistics(col("text"))
    model = QualityModel.fit(
        docs.select("doc_id", statistics.alias("statistics")),
        read_table(spark, sf_dir, "labels"),
    )
    return docs.where(model.score(statistics) >= MIN_QUALITY_SCORE)


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on `lang` and drop low-confidence documents, such as those with no letters.

    Rows with a null `lang` are scored like any other. If `lang` is null in every row, no language is recognised.
    """
    return docs.where(
        LanguageModel.fit(docs).identify(col("text"))["score"]
        >= MIN_LANGUAGE_CONFIDENCE
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group. Identical rows are kept once."""
    return drop_near_duplicates(docs, size=5, threshold=0.8)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each source to its target weight. Null counts as a source; copies keep their id."""
    return mix_documents(docs, MIX_CONFIG, prose_ratio(col("text")))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates, into training sequences. Return the chunks with their ids."""
    return pack(docs, load_encoder(SEQUENCE_END_ID), SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_clear_language),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet.

    A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = compute_and_store(spark, partial(stage, spark, docs, sf_dir))
    return docs
