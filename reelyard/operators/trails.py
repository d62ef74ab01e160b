"""Trails: walks along directed edges (src, dst) that may revisit a node but never repeat an edge.

Edges must be distinct. They are read several times and should be materialized.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, struct

from reelyard.operators.joins import (
    lookup,
    filter_by_ids,
    repartition_for_fanout,
    union_all,
)
from reelyard.operators.lineage import materialize

MAX_COUNTED_HOPS = 3

# Start nodes: a sequence of ids, a DataFrame with a `src` column, or None for all nodes.
StartNodes = Sequence[int] | DataFrame | None


def leaving(rows: DataFrame, starts: StartNodes) -> DataFrame:
    """Filter to the rows whose `src` is a start node."""
    if isinstance(starts, DataFrame):
        return rows.join(starts, "src", "left_semi")
    return filter_by_ids(rows, "src", starts)


def list_trails(
    edges: DataFrame, min_hops: int, max_hops: int, starts: StartNodes = None
) -> DataFrame:
    """Return one row (src, hops, dst, path) per trail, where `path` contains its hops + 1 nodes."""
    if not 1 <= min_hops <= max_hops:
        raise ValueError(f"no trail has a length from {min_hops} to {max_hops}")
    trails_by_length = [
        leaving(edges, starts).selectExpr(
            "src", "1 AS hops", "dst", "array(src, dst) AS path"
        )
    ]
    for hops in range(2, max_hops + 1):
        trails_by_length.append(extend_trails(trails_by_length[-1], edges, hops))
    return union_all(trails_by_length[min_hops - 1 :])


def extend_trails(trails: DataFrame, edges: DataFrame, hops: int) -> DataFrame:
    """Extend trails of length `hops` - 1 to length `hops` by appending an unused edge."""
    is_unused_edge = " AND ".join(
        f"(path[{step}] != via OR path[{step + 1}] != dst)" for step in range(hops - 1)
    )
    return (
        trails.withColumnRenamed("dst", "via")
        .join(edges.selectExpr("src AS via", "dst"), "via")
        .where(is_unused_edge)
        .selectExpr("src", f"{hops} AS hops", "dst", "array_append(path, dst) AS path")
    )


def count_trails(
    edges: DataFrame,
    lengths: Sequence[int],
    group_col: str = "dst",
    starts: StartNodes = None,
) -> DataFrame:
    """Count `trails` by `src`, length (`hops`) and an attribute of the end node.

    `group_col` is a column of `edges` that describes `dst`. Trails of up to three hops are not enumerated: counts are
    multiplied hop by hop, and the few walk patterns that repeat an edge are then subtracted.
    """
    return _count_short_trails(
        edges,
        lengths,
        group_col,
        starts,
        _estimate_walk_counts(edges, max(lengths), group_col, starts),
    )


def expand_neighbourhoods(
    edges: DataFrame, radius: int, group_col: str, starts: StartNodes = None
) -> tuple[DataFrame, DataFrame]:
    """Expand each `src`'s trails of 1 to `radius` edges once, and return two DataFrames derived from them.

    The first contains the source node (`via`) of each trail's last edge. The second counts `trails` like
    `count_trails`, but summed over all lengths.
    """
    if not 1 <= radius <= MAX_COUNTED_HOPS:
        raise ValueError(
            f"the radius must be from 1 to {MAX_COUNTED_HOPS}, not {radius}"
        )
    start_edges = leaving(edges, starts)
    row_estimates = _estimate_walk_counts(edges, radius, group_col, starts)
    prefix_parts = [
        start_edges.selectExpr("src", "src AS dst", "1 AS trails").distinct()
    ]
    if radius > 1:
        prefix_parts.append(
            _count_short_trails(
                edges, range(1, radius), "dst", starts, row_estimates
            ).drop("hops")
        )
    prefix_counts = materialize(union_all(prefix_parts))
    corrections = (
        _to_unit_counts(
            _find_repeated_edge_walks(start_edges, edges, hops), hops, group_col, -1
        ).drop("hops")
        for hops in range(2, radius + 1)
    )
    partial_counts = union_all(
        [_extend_counts(prefix_counts, edges, group_col), *corrections]
    )
    return prefix_counts.selectExpr("src", "dst AS via"), _sum_trail_counts(
        partial_counts,
        sum(row_estimates[hops, group_col] for hops in range(1, radius + 1)),
    )


def count_closed_trails(edges: DataFrame, radius: int) -> DataFrame:
    """Count the `trails` of 1 to `radius` edges (at most three) that start and end at each `src`."""
    edges = edges.select("src", "dst")
    self_loops = edges.where("src = dst").select("src")
    non_loop_edges = edges.where("src != dst")
    reciprocal_edges = non_loop_edges.join(
        non_loop_edges.toDF("dst", "src"), ["src", "dst"], "left_semi"
    )
    starts = [self_loops, reciprocal_edges.select("src")][:radius]
    if radius == MAX_COUNTED_HOPS:
        # A 2-cycle plus a self-loop: two trails from the looped node (loop first or last), one from the other node.
        starts.append(
            reciprocal_edges.join(self_loops, "src", "left_semi").selectExpr(
                "explode(array(src, src, dst)) AS src"
            )
        )
        starts.append(
            _find_triangles(non_loop_edges).selectExpr(
                "explode(array(src, via, dst)) AS src"
            )
        )
    return union_all(starts).groupBy("src").agg(count("*").alias("trails"))


def _find_triangles(edges: DataFrame) -> DataFrame:
    """Find each cycle src -> via -> dst -> src once, joining on its lowest-degree node to avoid fan-out at hubs."""
    degrees = (
        edges.selectExpr("explode(array(src, dst)) AS node").groupBy("node").count()
    )
    ranked_edges = materialize(
        lookup(
            lookup(edges, degrees.toDF("src", "src_degree"), "src"),
            degrees.toDF("dst", "dst_degree"),
            "dst",
        ).selectExpr(
            "src", "dst", "struct(src_degree, src) < struct(dst_degree, dst) AS rises"
        )
    )
    descending, ascending = (
        ranked_edges.where(condition).drop("rises")
        for condition in ("NOT rises", "rises")
    )
    wedges = descending.toDF("src", "via").join(ascending.toDF("via", "dst"), "via")
    return wedges.join(edges.toDF("dst", "src"), ["src", "dst"], "left_semi")


def _count_short_trails(
    edges: DataFrame,
    lengths: Sequence[int],
    group_col: str,
    starts: StartNodes,
    row_estimates: Counter,
) -> DataFrame:
    start_edges = leaving(edges, starts)
    partial_counts = (
        [_to_unit_counts(start_edges, 1, group_col)] if 1 in lengths else []
    )
    if short_lengths := [hops for hops in lengths if 1 < hops <= MAX_COUNTED_HOPS]:
        prefix_counts = _count_short_trails(
            edges, [hops - 1 for hops in short_lengths], "dst", starts, row_estimates
        )
        partial_counts.append(
            _extend_counts(
                prefix_counts.withColumn("hops", col("hops") + 1), edges, group_col
            )
        )
        partial_counts += [
            _to_unit_counts(
                _find_repeated_edge_walks(start_edges, edges, hops), hops, group_col, -1
            )
            for hops in short_lengths
        ]
    for hops in (hops for hops in lengths if hops > MAX_COUNTED_HOPS):
        end_nodes = edges.select(col("dst").alias("end"), group_col).distinct()
        trails = list_trails(edges, hops, hops, starts).selectExpr("src", "dst AS end")
        partial_counts.append(
            _to_unit_counts(lookup(trails, end_nodes, "end"), hops, group_col)
        )
    if max(lengths) == 1 and group_col == "dst":
        return partial_counts[0]
    return _sum_trail_counts(
        union_all(partial_counts),
        sum(row_estimates[hops, group_col] for hops in lengths),
    )


def _estimate_walk_counts(
    edges: DataFrame, max_hops: int, group_col: str, starts: StartNodes
) -> Counter:
    """Return degree-based upper bounds on the rows to aggregate for 2- and 3-hop trails, as {(hops, column): rows}."""
    row_estimates = Counter()
    if max_hops < 2:
        return row_estimates
    endpoint_counts = [
        leaving(edges, starts).groupBy("dst").count().toDF("src", "ways")
    ]
    for _ in range(2, min(max_hops, MAX_COUNTED_HOPS)):
        endpoint_counts.append(
            lookup(edges, endpoint_counts[-1], "src")
            .groupBy("dst")
            .agg(F.sum("ways"))
            .toDF("src", "ways")
        )
    out_degrees = edges.groupBy("src").agg(
        count("*").alias("nodes"), count_distinct(struct(group_col)).alias("kinds")
    )
    totals = (
        union_all(
            counts.withColumn("hops", lit(hops))
            for hops, counts in enumerate(endpoint_counts, 2)
        )
        .join(out_degrees, "src")
        .groupBy("hops")
        .agg(expr("sum(ways * nodes)"), expr("sum(ways * kinds)"))
    )
    for hops, node_estimate, group_estimate in totals.collect():
        row_estimates[hops, "dst"], row_estimates[hops, group_col] = (
            node_estimate,
            group_estimate,
        )
    return row_estimates


def _to_unit_counts(
    rows: DataFrame, hops: int, group_col: str, sign: int = 1
) -> DataFrame:
    return rows.selectExpr("src", f"{hops} AS hops", group_col, f"{sign}L AS trails")


def _extend_counts(counts: DataFrame, edges: DataFrame, group_col: str) -> DataFrame:
    """Count the walks formed by appending any edge to the counted trails. Edges are pre-aggregated by `group_col`."""
    last_edges = edges.selectExpr("src AS via", group_col)
    last_edges = (
        last_edges.withColumn("count", lit(1))
        if group_col == "dst"
        else last_edges.groupBy("via", group_col).count()
    )
    walks = counts.withColumnRenamed("dst", "via").join(last_edges, "via")
    return walks.withColumn("trails", col("trails") * col("count")).drop("via", "count")


def _sum_trail_counts(partial_counts: DataFrame, expected_rows: int) -> DataFrame:
    """Sum partial counts in partitions of bounded size, avoiding map-side aggregation in the fan-out tasks."""
    keys = partial_counts.drop("trails").columns
    totals = (
        repartition_for_fanout(partial_counts, *keys, expected_rows=expected_rows)
        .groupBy(*keys)
        .agg(F.sum("trails").alias("trails"))
    )
    return totals.where(col("trails") > 0)


def _find_repeated_edge_walks(
    start_edges: DataFrame, edges: DataFrame, hops: int
) -> DataFrame:
    """Return the first edge a -> b of each walk in which only the last edge is a repeat. Each such walk ends at b."""
    if hops == 2:
        return start_edges.where("src = dst")
    non_loop_edges = start_edges.where("src != dst")
    edges_to_self_loops = non_loop_edges.join(
        edges.where("src = dst").select("dst"), "dst", "left_semi"
    )
    reciprocal_edges = non_loop_edges.join(
        edges.selectExpr("dst AS src", "src AS dst"), ["src", "dst"], "left_semi"
    )
    return edges_to_self_loops.unionByName(reciprocal_edges)
