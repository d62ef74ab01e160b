"""Join and union helpers that tolerate key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, greatest, lit

BROADCAST_BYTES = 16 * 1024 * 1024
FIELD_BYTES = 16

# A join key with more rows than this on both sides is never expanded into its cross product.
HOT_KEY_THRESHOLD = 500

# Number of narrow rows that one task can group and sort in memory.
ROWS_PER_TASK = 1_000_000


def lookup(
    facts: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `facts` to a `summary` that was just aggregated by the join key.

    Adaptive query execution splits a skewed partition only if both join inputs come directly from a shuffle, and an
    input aggregated by the join key needs no further shuffle. Wrapping its key in a no-op expression forces one.
    This adds no cost when Spark broadcasts the summary.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return facts.join(
        summary.withColumns({key: greatest(key, key) for key in keys}), keys, how
    )


def flagged(rows: DataFrame, members: DataFrame, name: str) -> DataFrame:
    """Add a boolean column `name` indicating whether the row's key is in `members`, a table of distinct keys."""
    joined = lookup(rows, members.withColumn(name, lit(True)), members.columns, "left")
    return joined.withColumn(name, col(name).isNotNull())


def filter_by_ids(rows: DataFrame, column: str, ids: Sequence[int] | None) -> DataFrame:
    """Return the rows whose `column` is in `ids`, or all rows if `ids` is None."""
    return rows if ids is None else rows.where(col(column).isin(list(ids)))


def find_hot_keys(left: DataFrame, right: DataFrame, key: str, crowd: int) -> DataFrame:
    """Return the `key` values with more than `crowd` rows on both sides, which would make a join quadratic."""
    frequent_keys = [
        df.groupBy(key).count().where(col("count") > crowd).select(key)
        for df in (left, right)
    ]
    return frequent_keys[0].join(frequent_keys[1], key, "left_semi")


def broadcast_if_small(
    rows: DataFrame, row_count: int, text_bytes: int = 0
) -> DataFrame:
    """Add a broadcast hint if the estimated size is within `BROADCAST_BYTES`; leave larger inputs to a shuffle join."""
    estimated_bytes = row_count * len(rows.columns) * FIELD_BYTES + text_bytes
    return broadcast(rows) if estimated_bytes <= BROADCAST_BYTES else rows


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_for_fanout(
    rows: DataFrame, *keys: str, expected_rows: int = 0
) -> DataFrame:
    """Repartition across all cores before a fan-out step, even if the input is small.

    If that step's `expected_rows` is given, add partitions as needed to keep each task near `ROWS_PER_TASK` rows.
    """
    return rows.repartition(
        max(get_parallelism(rows.sparkSession), expected_rows // ROWS_PER_TASK), *keys
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
