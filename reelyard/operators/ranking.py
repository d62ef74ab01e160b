"""Top-k, ranking and running totals that never sort an entire group in a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from reelyard.operators.joins import broadcast_if_small
from reelyard.operators.lineage import materialize_with_metrics

SortOrder = Sequence[Column | str]

SLICE_COLUMN = "_slice"


def top_k(
    rows: DataFrame, order: SortOrder, k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top `k` rows, ranked from 1. The single-partition window only processes these `k` rows."""
    return (
        rows.orderBy(*order)
        .limit(k)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order)))
    )


def top_k_per_group(
    rows: DataFrame, keys: SortOrder, order: SortOrder, k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1.

    Spark limits each group to `k` rows per task before the shuffle, but only up to `windowGroupLimitThreshold`.
    For a larger `k`, the same limit is applied explicitly per input partition.
    """
    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        local_rank = row_number().over(
            Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order)
        )
        rows = rows.withColumn(SLICE_COLUMN, spark_partition_id()).withColumn(
            rank_col, local_rank
        )
        rows = rows.where(col(rank_col) <= k).drop(SLICE_COLUMN, rank_col)
    return rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ).where(col(rank_col) <= k)


@dataclass(frozen=True)
class Ordered:
    """Rows range-partitioned by (keys, order), so that a hot key spans many partitions of similar size.

    Keys must not be null, and `order` must be unique within each key. `row_count` is measured at partitioning time.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: SortOrder
    slices: int
    row_count: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order: SortOrder) -> "Ordered":
        """Range-partition the rows. Boundaries are sampled, so materializing keeps them stable across retries."""
        partitioned = rows.repartitionByRange(*keys, *order).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
        partitioned, metrics = materialize_with_metrics(
            partitioned, last_slice=F.max(SLICE_COLUMN), row_count=count("*")
        )
        return cls(
            partitioned,
            keys,
            order,
            (metrics["last_slice"] or 0) + 1,
            metrics["row_count"],
        )

    def with_rows(self, rows: DataFrame) -> "Ordered":
        """Reuse the partitioning for rows derived from `self.rows` by filtering or adding columns."""
        return replace(self, rows=rows)

    def running(self, **amounts: Column) -> DataFrame:
        """Add the running total of each amount per key, up to and including the current row."""
        return self.accumulated(
            amounts,
            F.sum,
            lambda local_total, offset: local_total + coalesce(offset, lit(0)),
        )

    def accumulated(
        self,
        values: dict[str, Column],
        aggregate: Callable[..., Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Add a running aggregate of each value by combining the partition-local result with earlier partitions."""
        running_window = (
            Window.partitionBy(*self.keys, SLICE_COLUMN)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        rows = self.rows.withColumns(
            {
                name: aggregate(value).over(running_window)
                for name, value in values.items()
            }
        )
        if self.slices == 1:
            return rows
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        preceding_aggs = struct(
            *(aggregate(name).over(preceding_window).alias(name) for name in values)
        )
        # Only a partition's first key can start in an earlier partition, so this has at most one row per partition.
        carryover = (
            self.rows.groupBy(*self.keys, SLICE_COLUMN)
            .agg(*(aggregate(value).alias(name) for name, value in values.items()))
            .select(
                *self.keys,
                SLICE_COLUMN,
                when(count("*").over(preceding_window) > 0, preceding_aggs).alias(
                    "_carried"
                )
            )
            .where(col("_carried").isNotNull())
        )
        return (
            rows.join(
                broadcast_if_small(carryover, self.slices),
                [*self.keys, SLICE_COLUMN],
                "left",
            )
            .withColumns(
                {name: combine(col(name), col("_carried")[name]) for name in values}
            )
            .drop("_carried")
        )


def running_totals(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, **amounts: Column
) -> DataFrame:
    """Add the running total of each non-null amount per key, up to and including the current row."""
    return Ordered.of(rows, keys, order).running(**amounts).drop(SLICE_COLUMN)


def running_maximum(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, **values: Column
) -> DataFrame:
    """Add the running maximum of each value per key, up to and including the current row."""
    return (
        Ordered.of(rows, keys, order)
        .accumulated(values, F.max, greatest)
        .drop(SLICE_COLUMN)
    )


def add_row_numbers(
    rows: DataFrame, order: SortOrder, output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers starting at 1, either globally or per key."""
    return running_totals(rows, keys, order, **{output_col: lit(1)})


def pair_with_following_rows(
    rows: DataFrame,
    order: SortOrder,
    offsets: Sequence[int],
    keys: Sequence[str] = (),
    keep_last: bool = False,
) -> DataFrame:
    """Pair each row with the following rows at the given offsets, like `lead`, either globally or per key.

    Adds the offset as `hops` and the following row as the struct `next`. Offsets past the last row are dropped,
    or kept with a null `next` if `keep_last` is set.
    """
    numbered = add_row_numbers(rows, order, "_position", keys)
    lead_rows = numbered.select(
        *keys, col("_position").alias("_wanted"), struct(*rows.columns).alias("next")
    )
    return (
        numbered.withColumn("hops", explode(lit(list(offsets))))
        .withColumn("_wanted", col("_position") + col("hops"))
        .join(lead_rows, [*keys, "_wanted"], "left" if keep_last else "inner")
        .drop("_position", "_wanted")
    )
