"""Approximate nearest neighbour search by cosine similarity, using shifted Hilbert curves.

Each curve sorts all vectors by the Hilbert key of a random projection on a randomly shifted grid, so similar vectors
tend to have nearby positions. A query scans a window around its position on every curve, and the hits are merged and
ranked by exact cosine similarity. The window is sized to reach a target recall, measured against brute-force search
on a sample of the queries: narrow for clustered vectors, and wide for unstructured ones.
"""

from dataclasses import dataclass, replace
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from reelyard.llm.tasks import (
    Columns,
    rows_to_columns,
    matrix_to_list_array,
    map_cogroups,
    map_column,
    list_array_to_matrix,
)
from reelyard.llm.vectors import (
    Points,
    iter_inner_products,
    rank_top_hits,
    filter_valid_vectors,
)
from reelyard.operators.joins import repartition_for_fanout
from reelyard.operators.lineage import materialize, stored
from reelyard.operators.ranking import running_totals, top_k_per_group

NUM_AXES = 15
BITS_PER_AXIS = 4
# The grid is shifted by up to this many standard deviations along each axis.
MAX_SHIFT = 0.2
MIN_SEGMENT_LENGTH = 1024
HITS_SCHEMA = "row LONG, query_id LONG, found LONG, vec_id LONG, score DOUBLE"


def find_nearest_by_cosine(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    recall: float = 0.95,
    curves: int = 24,
    sample_rows: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours: `query_id`, `rank`, `vec_id` and exact cosine `score`.

    Every candidate is indexed. Up to `sample_rows` candidates are used to centre and scale the grids, and up to
    `sample_rows` queries are searched by brute force to tune the window. Each output row also includes that `window`
    (the number of positions scanned on either side) and the `sample_recall` it achieves.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches its own id and returns
    all candidates if there are fewer than `k`. Ties go to the smaller id. Rows with a null id, a null or zero vector,
    or a null or non-finite component are dropped. Rows are deduplicated and shorter vectors are zero-padded. The
    result is empty if either input is empty.
    """
    # Among identical vectors, only the k + 1 smallest ids can appear in a result, so only those need indexing.
    pruned = top_k_per_group(
        _filter_nonzero_vectors(candidates), ["embedding"], ["vec_id"], k + 1
    ).drop("place")
    points = Points.of(_filter_nonzero_vectors(queries), pruned)
    fit_sample = _sample(points.candidates, sample_rows).toArrow()["embedding"]
    points = _with_curve_positions(
        points, Curves.fit(_normalize_vectors(fit_sample, points.width), curves, seed)
    )

    gaps = _estimate_required_windows(points, k, curves, sample_rows)
    window = max(2 * (k + 1), gaps[ceil(recall * len(gaps)) - 1] if gaps else 0)
    sample_recall = sum(gap <= window for gap in gaps) / len(gaps) if gaps else 1.0
    hits = _search_windows(points, k, window)
    unique_hits = hits.groupBy("row", "query_id", "found", "vec_id").agg(
        F.max("score").alias("score")
    )
    metric_cols = lit(window).cast("bigint").alias("window"), lit(sample_recall).alias(
        "sample_recall"
    )
    return rank_top_hits(unique_hits, k).select(
        "query_id", "rank", "vec_id", "score", *metric_cols
    )


@dataclass(frozen=True)
class Curves:
    """Affine maps from unit vectors to `NUM_AXES` coordinates per curve, with roughly zero mean and unit variance."""

    projection: np.ndarray
    offset: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, curves: int, seed: int) -> "Curves":
        rng = np.random.default_rng(seed)
        width = sample.shape[1]
        # Orthogonal axes minimize redundancy between coordinates.
        bases = [
            np.linalg.qr(rng.normal(size=(width, min(width, curves * NUM_AXES))))[0]
            for _ in range(ceil(curves * NUM_AXES / width))
        ]
        projection = np.hstack(bases)[:, : curves * NUM_AXES]
        projected = (sample if len(sample) else np.zeros((1, width))) @ projection
        std = np.maximum(projected.std(axis=0), 1e-6)
        shift = rng.uniform(-MAX_SHIFT, MAX_SHIFT, curves * NUM_AXES)
        return cls(projection / std, shift - projected.mean(axis=0) / std)

    def keys(self, vectors: pa.Array) -> pa.ListArray:
        """Compute each vector's Hilbert key on every curve."""
        coordinates = (
            _normalize_vectors(vectors, len(self.projection)) @ self.projection
            + self.offset
        )
        # Approximate the normal CDF so that vectors are spread about evenly over the cells of each axis.
        quantiles = (1 + np.tanh(0.85 * coordinates)) / 2
        cells = np.minimum(
            quantiles * 2**BITS_PER_AXIS, 2**BITS_PER_AXIS - 1
        ).astype(np.uint8)
        return matrix_to_list_array(
            compute_hilbert_keys(cells.reshape(-1, NUM_AXES), BITS_PER_AXIS).reshape(
                len(vectors), -1
            )
        )


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert key of each row of grid coordinates (Skilling, "Programming the Hilbert curve")."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        lower_bits = axes.dtype.type((1 << level) - 1)
        for axis in axes:
            invert_mask = ((axis >> level) & 1) * lower_bits
            swap_mask = (axes[0] ^ axis) & (lower_bits ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    # Interleaved level by level, the bits now form the Gray code of the key.
    keys = np.zeros(len(cells), np.int64)
    parity = np.zeros(len(cells), axes.dtype)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= (axis >> level) & 1
            keys = keys << 1 | parity
    return keys


def _filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return (
        filter_valid_vectors(vectors)
        .where(exists("embedding", lambda x: x != 0))
        .distinct()
    )


def _sample(points: DataFrame, size: int) -> DataFrame:
    return points.orderBy(xxhash64("vec_id", "embedding")).limit(size)


def _with_curve_positions(points: Points, curves: Curves) -> Points:
    """Add `places`: the point's position on each curve, as an inclusive running count of candidates."""
    keyed = repartition_for_fanout(points.rows, "row").select(
        "row",
        "vec_id",
        "is_query",
        F.hash("embedding").alias("content"),
        map_column(col("embedding"), curves.keys, "ARRAY<LONG>").alias("keys"),
    )
    entries = (
        stored(keyed).select("*", posexplode("keys").alias("curve", "key")).drop("keys")
    )
    sort_cols = ["key", "content", "vec_id", "row"]
    positions = (
        running_totals(
            entries, ["curve"], sort_cols, place=(~col("is_query")).cast("bigint")
        )
        .groupBy("row")
        .agg(
            sort_array(collect_list(struct("curve", "place")))["place"].alias("places")
        )
    )
    return replace(points, rows=stored(points.rows.join(positions, "row")))


def _estimate_required_windows(
    points: Points, k: int, curves: int, sample_rows: int
) -> list[int]:
    """Return the minimum window needed to find each true neighbour of the sampled queries, sorted ascending."""
    sample = materialize(_sample(points.queries, sample_rows))
    brute_force = partial(_search_block, k=k, width=points.width, curves=curves)
    hits = points.against_all(
        sample,
        sample_rows,
        brute_force,
        "row LONG, vec_id LONG, score DOUBLE, gap LONG",
    )
    return sorted(hit.gap for hit in rank_top_hits(hits, k).select("gap").collect())


def _search_windows(points: Points, k: int, window: int) -> DataFrame:
    """Partition the curves into segments and search those that overlap each query's windows."""
    length = min(max(2 * window, MIN_SEGMENT_LENGTH), points.block_rows)
    curve_cols = [
        "row",
        "vec_id",
        "embedding",
        posexplode("places").alias("curve", "place"),
    ]
    segments_sql = f"explode(sequence(greatest(place - {window}, 0) div {length}, (place + {window}) div {length}))"
    return map_cogroups(
        points.queries.select(*curve_cols).withColumn("segment", expr(segments_sql)),
        points.candidates.select(*curve_cols).withColumn(
            "segment", expr(f"place div {length}")
        ),
        ["curve", "segment"],
        partial(_search_segment, k=k, width=points.width, window=window),
        HITS_SCHEMA,
    )


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, width: int, curves: int
) -> Columns:
    ids = candidates["vec_id"].to_numpy()
    positions = list_array_to_matrix(candidates["places"], curves, np.int64)
    cosines = iter_inner_products(
        _normalize_vectors(queries["embedding"], width),
        _normalize_vectors(candidates["embedding"], width),
    )
    return rows_to_columns(
        (query["row"], ids[i], scores[i], np.abs(positions[i] - query["places"]).min())
        for query, scores in zip(queries.drop_columns("embedding").to_pylist(), cosines)
        for i in _top_k_indices(scores, ids, query["vec_id"], k)
    )


def _search_segment(
    queries: pa.Table, candidates: pa.Table, k: int, width: int, window: int
) -> Columns:
    candidates = candidates.sort_by("place")
    row_ids, ids, positions = (
        candidates[name].to_numpy() for name in ("row", "vec_id", "place")
    )
    unit_vectors = _normalize_vectors(candidates["embedding"], width)
    hits = []
    for batch in queries.to_batches(MIN_SEGMENT_LENGTH):
        for query, query_vec in zip(
            batch.drop_columns("embedding").to_pylist(),
            _normalize_vectors(batch["embedding"], width),
        ):
            start, end = np.searchsorted(
                positions, [query["place"] - window, query["place"] + window + 1]
            )
            # Unlike matmul, einsum rounds every row the same way, so identical vectors get identical scores.
            scores = np.einsum("ij,j->i", unit_vectors[start:end], query_vec)
            hits += [
                (
                    query["row"],
                    query["vec_id"],
                    row_ids[start + i],
                    ids[start + i],
                    scores[i],
                )
                for i in _top_k_indices(scores, ids[start:end], query["vec_id"], k)
            ]
    return rows_to_columns(hits)


def _top_k_indices(
    scores: np.ndarray, ids: np.ndarray, query_id: int, k: int
) -> np.ndarray:
    indices = np.flatnonzero(ids != query_id)
    if len(indices) > k:
        indices = indices[scores[indices] >= np.partition(scores[indices], -k)[-k]]
    return indices[np.lexsort((ids[indices], -scores[indices]))[:k]]


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = list_array_to_matrix(vectors, width)
    # Scale by the largest component first to avoid overflow or underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
