"""Exact top-k inner product search using histogram selection.

Selection avoids storing or sorting scores. Each pass recomputes all scores and bins them, per query, by their next few
bits. The per-block counts are summed into a global histogram to locate the bin containing the k-th score, and the next
pass refines only that bin. Once the k-th score is known, a final pass keeps the candidates that score at least as high.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    floor,
    lit,
    transform,
    when,
)

from reelyard.llm.tasks import Columns, rows_to_columns, list_array_to_matrix
from reelyard.llm.vectors import (
    Points,
    iter_inner_products,
    rank_top_hits,
    filter_valid_vectors,
)
from reelyard.operators.lineage import materialize

BITS_PER_PASS = 10
EXACT_FLOAT_BITS = 53


def quantise_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Drop invalid vectors and quantise each component `x` to the integer ``floor(scale * x)``."""
    quantised = transform("embedding", lambda x: floor(scale * x.cast("double")))
    return filter_valid_vectors(vectors).withColumn("embedding", quantised)


def find_top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return each query's top `k` candidates by inner product: `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `embedding`; other columns are ignored. A query never matches its own id
    and returns all candidates if there are fewer than `k`. Ties go to the smaller id. Rows with a null id, vector or
    component are dropped. Duplicate rows are kept and shorter vectors are zero-padded. The result is empty if either
    input is empty. Raises `OverflowError` if the vector norms are large enough that a score could overflow 64 bits.
    """
    points = Points.of(filter_valid_vectors(queries), filter_valid_vectors(candidates))
    score_bits = _compute_score_bits(points)
    scorer = _Scorer(
        points.width, np.float64 if score_bits <= EXACT_FLOAT_BITS else np.int64
    )

    # Invariant: a query's k-th score is the `wanted`-th highest of those where `score >> prev_shift` equals its `bin`.
    state = points.queries.withColumns({"bin": lit(0), "wanted": lit(k)})
    prev_shift = None
    for shift in [*range(score_bits - BITS_PER_PASS, 0, -BITS_PER_PASS), 0]:
        histogram_fn = partial(scorer.histograms, known=prev_shift, shift=shift)
        counts = points.against_all(
            state,
            points.query_count,
            histogram_fn,
            "row LONG, wanted LONG, bin LONG, n LONG",
        )
        state = materialize(points.queries.join(_find_kth_score_bin(counts), "row"))
        prev_shift = shift

    hits_schema = "row LONG, query_id LONG, vec_id LONG, score LONG"
    hits = points.against_all(state, points.query_count, scorer.hits, hits_schema)
    return rank_top_hits(hits, k).select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _Scorer:
    width: int
    dtype: type

    def histograms(
        self, queries: pa.Table, candidates: pa.Table, known: int | None, shift: int
    ) -> Columns:
        rows = []
        for query, _, scores in self._scores(queries, candidates):
            if known is not None:
                scores = scores[scores >> known == query["bin"]]
            if len(scores):
                bins = scores >> shift
                max_bin = bins.max()
                counts = np.bincount(max_bin - bins)
                # This block's k-th score is a lower bound on the global one, so lower bins can be pruned.
                counts = counts[: np.searchsorted(counts.cumsum(), query["wanted"]) + 1]
                rows += [
                    (query["row"], query["wanted"], max_bin - i, counts[i])
                    for i in np.flatnonzero(counts)
                ]
        return rows_to_columns(rows)

    def hits(self, queries: pa.Table, candidates: pa.Table) -> Columns:
        rows = []
        for query, ids, scores in self._scores(queries, candidates.sort_by("vec_id")):
            above, tied = np.flatnonzero(scores > query["bin"]), np.flatnonzero(
                scores == query["bin"]
            )
            rows += [
                (query["row"], query["vec_id"], ids[i], scores[i])
                for i in (*above, *tied[: query["wanted"]])
            ]
        return rows_to_columns(rows)

    def _scores(
        self, queries: pa.Table, candidates: pa.Table
    ) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
        ids = candidates["vec_id"].to_numpy()
        matrices = (
            list_array_to_matrix(table["embedding"], self.width, self.dtype)
            for table in (queries, candidates)
        )
        for query, scores in zip(
            queries.drop_columns("embedding").to_pylist(),
            iter_inner_products(*matrices),
        ):
            not_self = ids != query["vec_id"]
            yield query, ids[not_self], scores[not_self].astype(np.int64)


def _compute_score_bits(points: Points) -> int:
    """Return the bit width needed for the magnitude of any score or partial sum, using the Cauchy-Schwarz bound."""
    sq_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    max_sq = points.rows.agg(
        *(F.max(when(col("is_query") == flag, sq_norm)) for flag in (True, False))
    ).first()
    rounding_margin = 1 + 1e-9
    bits = int(sqrt((max_sq[0] or 0) * (max_sq[1] or 0)) * rounding_margin).bit_length()
    if bits > 63:
        raise OverflowError("these vectors' inner products may not fit in 64 bits")
    return bits


def _find_kth_score_bin(counts: DataFrame) -> DataFrame:
    higher_bins = (
        Window.partitionBy("row")
        .orderBy(desc("bin"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        counts.groupBy("row", "wanted", "bin")
        .agg(F.sum("n").alias("n"))
        .withColumn(
            "wanted", col("wanted") - coalesce(F.sum("n").over(higher_bins), lit(0))
        )
        .where("wanted > 0")
        .groupBy("row")
        .agg(F.min("bin").alias("bin"), F.min("wanted").alias("wanted"))
    )
