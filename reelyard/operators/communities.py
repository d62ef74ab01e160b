"""Modularity-based community detection using the Louvain method with parallel node moves."""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from reelyard.operators.joins import broadcast_if_small, flagged, lookup
from reelyard.operators.lineage import materialize, materialize_with_metrics, stored

# Convergence threshold on the modularity gain per iteration. Modularity is at most 1.
TOLERANCE = 1e-3


def find_communities(edges: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Assign a community `label` (a node id) to each `node` linked to another, treating edges (src, dst) as undirected.

    Each level moves nodes between communities until modularity converges, then contracts each community into a single
    node. The algorithm stops when a level gains less than `tolerance`. Nodes only join a neighbour's community, so
    communities never span connected components. The result is deterministic for a given set of edges.
    """
    weighted_edges = (
        edges.where("src != dst")
        .selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
        .distinct()
        .selectExpr("src", "dst", "1L AS weight")
    )
    labels = None
    while True:
        weighted_edges = stored(weighted_edges)
        level_labels, node_count, modularity_gain = _move_nodes(
            weighted_edges, tolerance
        )
        label_lookup = broadcast_if_small(level_labels, node_count)
        if labels is None:
            labels = level_labels
        else:
            labels = labels.join(
                label_lookup.toDF("label", "merged"), "label"
            ).selectExpr("node", "merged AS label")
        if modularity_gain < tolerance:
            return labels
        weighted_edges = (
            weighted_edges.join(label_lookup.toDF("src", "src_label"), "src")
            .join(label_lookup.toDF("dst", "dst_label"), "dst")
            .groupBy(col("src_label").alias("src"), col("dst_label").alias("dst"))
            .agg(F.sum("weight").alias("weight"))
        )


def _move_nodes(edges: DataFrame, tolerance: float) -> tuple[DataFrame, int, float]:
    """Iteratively move each node to the neighbouring community with the highest modularity gain.

    Returns the best labels found, the node count, and the modularity gain. Two rules prevent parallel moves from
    oscillating: nodes only move to a community of greater volume (ties broken by label), and a singleton stays in
    place if another node has chosen to join it.
    """
    state, graph_metrics = materialize_with_metrics(
        edges.groupBy("src").agg(
            col("src").alias("label"), F.sum("weight").alias("degree")
        ),
        nodes=F.count("*"),
        degrees=F.sum("degree"),
    )
    maybe_broadcast = partial(broadcast_if_small, row_count=graph_metrics["nodes"])
    total_degree = graph_metrics["degrees"] or 1
    edges = edges.where("src != dst")
    is_own_community = col("label") == col("own")
    volume_without_node = col("volume") - when(
        is_own_community, col("degree")
    ).otherwise(0)
    gain = col("pull") - col("degree") * (volume_without_node / total_degree)
    best_label = F.max(struct(gain, is_own_community, "label"))["label"]
    modularities = []
    for step in count(1):
        volumes = state.groupBy("label").agg(F.sum("degree").alias("volume"))
        state = materialize(
            lookup(state, maybe_broadcast(volumes), "label").select(
                "src", "label", "degree", "volume"
            )
        )
        moves, step_metrics = materialize_with_metrics(
            edges.join(
                maybe_broadcast(state).toDF("dst", "label", "degree", "volume"), "dst"
            )
            .select("src", "label", "volume", "weight")
            .unionByName(state.selectExpr("src", "label", "volume", "0L AS weight"))
            .groupBy("src", "label", "volume")
            .agg(F.sum("weight").alias("pull"))
            .join(
                maybe_broadcast(state).toDF("src", "own", "degree", "own_volume"), "src"
            )
            .where("volume > own_volume OR (volume = own_volume AND label >= own)")
            .groupBy("src", "own", "degree", expr("degree = own_volume AS alone"))
            .agg(
                best_label.alias("label"),
                F.max(when(is_own_community, gain)).alias("held"),
            ),
            step,
            # Sum as decimals so that floating-point summation order can't affect the convergence check.
            held=F.sum(col("held").cast("decimal(28,6)")),
        )
        # The nodes' gains in their current communities sum to the modularity, up to a per-level constant.
        modularity = float(step_metrics["held"] or 0) / total_degree
        if not modularities or modularity > modularities[-1]:
            best_state = state
        modularities.append(modularity)
        if step > 1 and modularity < modularities[-2] + tolerance:
            return (
                best_state.selectExpr("src AS node", "label"),
                graph_metrics["nodes"],
                max(modularities) - modularities[0],
            )
        target_communities = (
            moves.where(~is_own_community).selectExpr("label AS own").distinct()
        )
        state = flagged(
            moves, maybe_broadcast(target_communities), "chosen"
        ).selectExpr("src", "if(alone AND chosen, own, label) AS label", "degree")
