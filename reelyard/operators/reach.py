"""Distances and paths over directed edges (src, dst), with no depth limit."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    octet_length,
)

from reelyard.operators.adjacency import Adjacency, NodeNumbers, has_non_integer_nodes
from reelyard.operators.edges import Edges
from reelyard.operators.joins import broadcast_if_small, lookup, union_all
from reelyard.operators.lineage import (
    AppendOnlyTable,
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)

# A frontier is considered small if it has at most this many pairs per edge.
SMALL_FRONTIER_THRESHOLD = 2

# Above this many levels, BFS compacts the older ones into one table to keep query plans small.
LEVELS_PER_MERGE = 16

# 2^12 registers: a standard error of 1.6% in at most 4 KB per node. Small sets are stored exactly.
SKETCH_BITS = 12


def shortest_distances(edges: Edges, starts: DataFrame | None = None) -> DataFrame:
    """Return the minimum `hops` (at least 1) for each reachable pair (src, dst), from `starts` or from all nodes.

    Each iteration expands the frontier and appends only new pairs. In an all-pairs search, a small frontier is joined
    with all known pairs (path doubling), so a long chain takes a logarithmic number of iterations. That join would be
    too expensive for a large frontier, which advances one hop at a time instead. A search from given start nodes also
    advances one hop at a time, and only processes nodes reachable from them.
    """
    if starts is None:
        initial_pairs = edges.written_out().selectExpr(
            "dst AS node", "1 AS value", "src AS origin"
        )
    else:
        initial_pairs = edges.carry(
            starts.toDF("node").selectExpr("node", "1 AS value", "node AS origin"),
            F.min,
        ).distinct()
    distances = AppendOnlyTable(initial_pairs.sparkSession)
    frontier, frontier_size = distances.add(initial_pairs)
    edge_count, depth = frontier_size, 1
    while frontier_size:
        known_pairs = distances.read()
        origins = frontier.select("origin").distinct()
        use_doubling = (
            starts is None
            and frontier_size <= SMALL_FRONTIER_THRESHOLD * edge_count
            and not edges.bundles
        )
        if use_doubling:
            candidates = frontier.toDF("via", "so_far", "origin").join(
                known_pairs.toDF("node", "value", "via"), "via"
            )
        else:
            candidates = edges.carry(frontier, F.min).withColumn("value", lit(1))
        visited = lookup(
            known_pairs,
            broadcast_if_small(origins, frontier_size),
            "origin",
            "left_semi",
        )
        next_depth = 2 * depth if use_doubling else depth + 1
        frontier, frontier_size = distances.add(
            candidates.groupBy("node", "origin")
            .agg((F.min("value") + depth).alias("value"))
            .join(visited, ["node", "origin"], "left_anti")
            .select("node", "value", "origin"),
            returning=f"value = {next_depth}",
        )
        depth = next_depth
    return distances.read().selectExpr("origin AS src", "node AS dst", "value AS hops")


def shortest_paths_to(
    edges: Edges,
    targets: DataFrame,
    directed: bool = True,
    wanted: Column | None = None,
) -> DataFrame:
    """Return the shortest `path` and its `hops` for each `node` that can reach one of the `targets` (node).

    A single breadth-first search from the targets covers all nodes. Ties go to the lexicographically smallest path.
    `wanted` optionally filters the result by `node`. Non-integer nodes are encoded as integers for the search, and
    only the returned paths are decoded.
    """
    if has_non_integer_nodes(edges):
        targets = targets.selectExpr("node AS dst").distinct()
        node_numbers = NodeNumbers.of(edges, targets)
        paths = shortest_paths_to(
            node_numbers.in_edges(edges),
            node_numbers.in_rows(targets).toDF("node"),
            directed,
        )
        if wanted is not None:
            selected_nodes = (
                node_numbers.table.withColumnRenamed("name", "node")
                .where(wanted)
                .selectExpr("number AS node")
            )
            paths = paths.join(selected_nodes, "node", "left_semi")
        return node_numbers.named_paths(paths).selectExpr(
            "path[0] AS node", "hops", "path"
        )
    with Adjacency.of(
        edges.reversed() if directed else edges.both_ways()
    ) as reverse_adjacency:
        paths = _bfs_from_targets(reverse_adjacency, targets, directed)
    return paths if wanted is None else paths.where(wanted)


def _bfs_from_targets(
    reverse_adjacency: Adjacency, targets: DataFrame, directed: bool
) -> DataFrame:
    levels = [_Level.of(targets.selectExpr("node", "array(node) AS path"))]
    for step in count(1):
        frontier = levels[-1]
        if not frontier.nodes:
            return _Level.merged(levels).rows.selectExpr(
                "node", "size(path) - 1 AS hops", "path"
            )
        if len(levels) > LEVELS_PER_MERGE:
            levels[:-2] = [_Level.of(_Level.merged(levels[:-2]).rows.hint("rebalance"))]
        # In an undirected graph, already visited neighbours can only be in the current or previous level.
        visited = _Level.merged(levels if directed else levels[-2:])
        next_frontier = (
            reverse_adjacency.carry(frontier.for_join())
            .join(visited.for_join().select("node"), "node", "left_anti")
            .groupBy("node")
            .agg(array_prepend(F.min("value"), col("node")).alias("path"))
        )
        levels.append(_Level.of(next_frontier, step))


@dataclass(frozen=True)
class _Level:
    """Materialized rows (node, path) of a BFS level, with their size metrics."""

    rows: DataFrame
    nodes: int
    text_bytes: int

    @classmethod
    def of(cls, rows: DataFrame, step: int = 0) -> "_Level":
        text_bytes = F.sum(octet_length(col("path").cast("string")))
        rows, metrics = materialize_with_metrics(
            rows, step, nodes=F.count("*"), text_bytes=text_bytes
        )
        return cls(rows, metrics["nodes"], metrics["text_bytes"] or 0)

    @classmethod
    def merged(cls, levels: Sequence["_Level"]) -> "_Level":
        rows = union_all(level.rows for level in levels)
        return cls(
            rows,
            sum(level.nodes for level in levels),
            sum(level.text_bytes for level in levels),
        )

    def for_join(self) -> DataFrame:
        return broadcast_if_small(self.rows, self.nodes, self.text_bytes)


def longest_descending_paths(nodes: DataFrame, edges: Edges) -> DataFrame:
    """Return the `length` and smallest `first_step` of each node's longest path through decreasing node ids, if any.

    Lengths propagate along the edges until convergence. That alone would take one iteration per edge of the longest
    path, so each node is also updated from a node `ahead` of it on its best path (pointer jumping). The jump distance
    doubles with each iteration, and the pointers are reset once none of them can advance.
    """
    reversed_edges = edges.reversed()
    state, node_count = materialize_with_count(
        nodes.selectExpr("node", "0 AS length", "node AS ahead", "0 AS gap")
    )
    totals, reset_pointers = {"length": 0, "gap": 0}, True
    for step in count(1):
        state_lookup = broadcast_if_small(state, node_count)
        previous_totals = totals
        edge_updates = reversed_edges.carry_upward(
            state_lookup.selectExpr("node", "struct(length + 1 AS length, node)")
        )
        pointer_updates = (
            state.toDF("node", "own_length", "via", "own_gap")
            .join(state_lookup.withColumnRenamed("node", "via"), "via")
            .selectExpr(
                "node",
                "greatest(own_length, own_gap + length) AS length",
                "ahead",
                "own_gap + gap AS gap",
            )
        )
        pointer_exprs = (
            ("nvl(value.node, node) AS ahead", "nvl2(value, 1, 0) AS gap")
            if reset_pointers
            else ("ahead", "gap")
        )
        state, totals = materialize_with_metrics(
            pointer_updates.unionByName(edge_updates, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("length", "ahead", "gap", "value")
                )
            )
            .selectExpr(
                "node", "greatest(length, value.length) AS length", *pointer_exprs
            ),
            step,
            **{name: coalesce(F.sum(name), lit(0)) for name in totals},
        )
        if totals["length"] == previous_totals["length"]:
            break
        reset_pointers = totals["gap"] == previous_totals["gap"]
    return (
        reversed_edges.carry_upward(
            state_lookup.selectExpr(
                "node", "struct(length + 1 AS length, -node AS negated)"
            )
        )
        .groupBy("node")
        .agg(F.max("value").alias("best"))
        .selectExpr("node", "best.length", "-best.negated AS first_step")
    )


def estimate_reach(edges: DataFrame, max_hops: int) -> DataFrame:
    """Estimate the number of other nodes (`reach`) within `max_hops` of each `node` that has an outgoing edge.

    Each node keeps a HyperLogLog sketch of its neighbourhood and merges in its successors' sketches once per hop,
    so the cost is linear in the number of edges regardless of how many pairs are connected.
    """
    # Add self-loops so that each node retains its own sketch; the node itself is subtracted from the final estimate.
    edges_with_loops = materialize(
        edges.select("src", explode(array("src", "dst")).alias("dst")).distinct()
    )
    sketches = edges_with_loops.groupBy("src").agg(
        hll_sketch_agg("dst", SKETCH_BITS).alias("sketch")
    )
    for _ in range(max_hops - 1):
        successor_sketches = lookup(
            edges_with_loops, sketches.toDF("dst", "sketch"), "dst"
        )
        sketches = successor_sketches.groupBy("src").agg(
            hll_union_agg("sketch").alias("sketch")
        )
    return sketches.select(
        col("src").alias("node"), (hll_sketch_estimate("sketch") - 1).alias("reach")
    )
