"""Shared vector search utilities: input validation and blockwise scoring of queries against all candidates."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
)

from reelyard.llm.tasks import Columns, map_cogroups
from reelyard.operators.lineage import store_with_metrics
from reelyard.operators.ranking import top_k_per_group

BLOCK_COMPONENTS = 1 << 21
MAX_SCORES_PER_BATCH = 1 << 22


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding`, dropping rows where either is null or any component is null or non-finite."""
    all_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    return vectors.select(col("vec_id").cast("bigint"), "embedding").where(
        col("vec_id").isNotNull() & all_finite
    )


@dataclass(frozen=True)
class Points:
    """Query and candidate vectors in one stored table, with a unique `row` id that distinguishes duplicate rows."""

    rows: DataFrame
    query_count: int
    candidate_count: int
    width: int

    @classmethod
    def of(cls, queries: DataFrame, candidates: DataFrame) -> "Points":
        vectors = queries.withColumn("is_query", lit(True)).unionByName(
            candidates.withColumn("is_query", lit(False))
        )
        stored_df, metrics = store_with_metrics(
            vectors.withColumn("row", monotonically_increasing_id()),
            queries=count_if("is_query"),
            candidates=count_if(~col("is_query")),
            width=F.max(size("embedding")),
        )
        return cls(
            stored_df, metrics["queries"], metrics["candidates"], metrics["width"] or 1
        )

    @property
    def queries(self) -> DataFrame:
        return self.rows.where("is_query").drop("is_query")

    @property
    def candidates(self) -> DataFrame:
        return self.rows.where("NOT is_query").drop("is_query")

    @property
    def block_rows(self) -> int:
        """The number of query or candidate vectors per block. A task holds one block of each in memory."""
        return ceil(BLOCK_COMPONENTS / self.width)

    def against_all(
        self,
        queries: DataFrame,
        query_count: int,
        score: Callable[[pa.Table, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply `score` to every pair of a block of `queries` and a block of candidates."""
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        query_blocks = max(ceil(query_count / self.block_rows), 1)
        candidate_blocks = max(
            ceil(self.candidate_count / self.block_rows),
            ceil(parallelism / query_blocks),
        )
        return map_cogroups(
            queries.withColumn("down", _assign_block(query_blocks)).withColumn(
                "across", _explode_blocks(candidate_blocks)
            ),
            self.candidates.withColumn(
                "down", _explode_blocks(query_blocks)
            ).withColumn("across", _assign_block(candidate_blocks)),
            ["down", "across"],
            score,
            schema,
        )


def iter_inner_products(
    queries: np.ndarray, candidates: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each query's inner products with all candidates, batching queries to bound memory use."""
    batch_size = ceil(MAX_SCORES_PER_BATCH / len(candidates))
    for start in range(0, len(queries), batch_size):
        yield from queries[start : start + batch_size] @ candidates.T


def rank_top_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top `k` hits per query `row` with their `rank`, by descending `score` and then ascending `vec_id`."""
    return top_k_per_group(hits, ["row"], [desc("score"), "vec_id"], k, "rank")


def _assign_block(block_count: int) -> Column:
    return pmod(F.hash("row"), lit(block_count))


def _explode_blocks(block_count: int) -> Column:
    return explode(sequence(lit(0), lit(block_count - 1)))
