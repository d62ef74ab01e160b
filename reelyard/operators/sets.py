"""Exact operations on many sets, each stored as distinct rows. No set is ever collected into a single row."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    least,
    shiftright,
    sort_array,
)

from reelyard.operators.joins import HOT_KEY_THRESHOLD, find_hot_keys, lookup, union_all
from reelyard.operators.lineage import (
    materialize_with_count,
    materialize,
    materialize_all,
)
from reelyard.operators.ranking import add_row_numbers


def find_similar_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all pairs of sets (id, element) with a Jaccard similarity of at least `threshold`, where `id` < `other`.

    Uses prefix filtering: similar sets must share one of their rarest elements, so only those are joined, and a
    frequent element only produces candidates for sets that contain little else. A 64-bit bitmap of each set prunes
    most remaining candidates before exact intersections are counted. `members` should be materialized.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    numerator = threshold.numerator
    denominator = threshold.denominator

    def meets_threshold(overlap: Column, size: Column, other_size: Column) -> Column:
        return overlap * (denominator + numerator) >= (size + other_size) * numerator

    set_summaries = members.groupBy("id").agg(
        count("*").alias("size"),
        expr("bit_or(shiftleft(1L, int(pmod(xxhash64(element), 64)))) AS digest"),
    )
    with_counts = lookup(members, members.groupBy("element").count(), "element")
    # `rest` counts an element plus the more frequent ones: the maximum overlap if it is the rarest shared element.
    ranked = add_row_numbers(
        with_counts, [desc("count"), "element"], "rest", keys=["id"]
    )
    prefixes = materialize(
        lookup(ranked, set_summaries, "id")
        .where(col("rest") * denominator >= col("size") * numerator)
        .select("element", "id", "size", "digest", "rest")
    )
    size = col("size")
    other_size = col("other_size")
    min_symmetric_diff = bit_count(col("digest").bitwiseXOR(col("other_digest")))
    max_overlap = least(
        "rest", "other_rest", shiftright(size + other_size - min_symmetric_diff, 1)
    )
    candidates = (
        prefixes.where(meets_threshold(col("rest"), size, size))
        .join(
            prefixes.toDF(
                "element", "other", "other_size", "other_digest", "other_rest"
            ),
            "element",
        )
        .where("size < other_size OR (size = other_size AND id < other)")
        .where(meets_threshold(max_overlap, size, other_size))
        .select("id", "other", "size", "other_size")
        .distinct()
    )
    return (
        candidates.join(members, "id")
        .join(members.selectExpr("id AS other", "element"), ["other", "element"])
        .groupBy("id", "other", "size", "other_size")
        .agg(count("*").alias("shared"))
        .where(meets_threshold(col("shared"), size, other_size))
        .select(
            least("id", "other").alias("id"),
            greatest("id", "other").alias("other"),
            "shared",
            (col("shared") / (size + other_size - col("shared"))).alias("similarity"),
        )
    )


def compute_union_sizes(
    choices: DataFrame, members: DataFrame, hot_key_threshold: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """For each `chooser` in `choices` (chooser, id), compute the union `size` of its sets in `members` (id, element).

    Hot sets, which have many elements and many choosers, are never expanded into (chooser, element) pairs. Choosers
    and elements are instead grouped by the hot sets they belong to and counted per group. Both inputs should be
    materialized.
    """
    hot_sets, hot_set_count = materialize_with_count(
        find_hot_keys(choices, members, "id", hot_key_threshold)
    )

    def count_distinct_elements(
        choices: DataFrame, members: DataFrame, condition: str = "true"
    ) -> DataFrame:
        pairs = choices.join(members, "id").where(condition)
        return pairs.groupBy("chooser").agg(count_distinct("element").alias("size"))

    if not hot_set_count:
        return count_distinct_elements(choices, members)

    hot_sets_by_chooser, hot_sets_by_element = materialize_all(
        choices.join(hot_sets, "id")
        .groupBy("chooser")
        .agg(sort_array(collect_list("id")).alias("chosen")),
        members.join(hot_sets, "id")
        .groupBy("element")
        .agg(sort_array(collect_list("id")).alias("holding")),
    )
    hot_union_sizes = (
        hot_sets_by_chooser.select("chosen")
        .distinct()
        .withColumn("id", explode("chosen"))
        .join(
            hot_sets_by_element.groupBy("holding")
            .count()
            .withColumn("id", explode("holding")),
            "id",
        )
        .where("id = array_min(array_intersect(chosen, holding))")
        .groupBy("chosen")
        .agg(F.sum("count").alias("size"))
    )
    remaining_sizes = count_distinct_elements(
        choices.join(hot_sets, "id", "left_anti").join(
            hot_sets_by_chooser, "chooser", "left"
        ),
        members.join(hot_sets, "id", "left_anti").join(
            hot_sets_by_element, "element", "left"
        ),
        "arrays_overlap(chosen, holding) IS NOT TRUE",
    )
    return (
        union_all(
            [
                remaining_sizes,
                lookup(hot_sets_by_chooser, hot_union_sizes, "chosen").select(
                    "chooser", "size"
                ),
            ]
        )
        .groupBy("chooser")
        .agg(F.sum("size").alias("size"))
    )
