"""PageRank by power iteration."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from reelyard.operators.edges import Edges
from reelyard.operators.joins import broadcast_if_small, union_all
from reelyard.operators.lineage import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)


def pagerank(
    nodes: DataFrame, edges: Edges, iterations: int, damping: float
) -> DataFrame:
    """Compute `in_degree` and `rank` for `nodes` (node) over distinct edges, ignoring self-loops. Ranks sum to 1.

    Dangling nodes (those with no outgoing edges) distribute their rank evenly across all nodes. Each rank is thus a
    uniform base rank plus incoming contributions, and each iteration computes the next base rank in the same pass.
    """
    nodes, node_count = materialize_with_count(nodes)
    send_to_dst = _make_message_sender(edges)
    send_to_src = _make_message_sender(edges.reversed())
    ones = broadcast_if_small(nodes.withColumn("value", lit(1)), node_count)
    state, metrics = materialize_with_metrics(
        nodes.join(
            send_to_dst(ones).groupBy("node").agg(F.sum("value").alias("in_degree")),
            "node",
            "left",
        )
        .join(
            send_to_src(ones).groupBy("node").agg(F.sum("value").alias("out_degree")),
            "node",
            "left",
        )
        .fillna(0)
        .withColumn("value", lit(0.0)),
        dead_ends=count_if(col("out_degree") == 0),
    )
    dangling_count = metrics["dead_ends"]
    uniform_rank = 1 / max(node_count, 1)
    base_rank, dangling_inflow = uniform_rank, 0.0
    for step in range(1, iterations + 1):
        contributions = state.where("out_degree > 0").select(
            "node", damping * (base_rank + col("value")) / col("out_degree")
        )
        base_rank = (
            1 - damping + damping * (dangling_count * base_rank + dangling_inflow)
        ) * uniform_rank
        state, metrics = materialize_with_metrics(
            state.withColumn("value", lit(0.0))
            .unionByName(
                send_to_dst(broadcast_if_small(contributions, node_count)),
                allowMissingColumns=True,
            )
            .groupBy("node")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("in_degree", "out_degree", "value")
                )
            ),
            step,
            stranded=F.sum(when(col("out_degree") == 0, col("value"))),
        )
        dangling_inflow = metrics["stranded"] or 0.0
    return state.select("node", "in_degree", (base_rank + col("value")).alias("rank"))


def _make_message_sender(edges: Edges) -> Callable[[DataFrame], DataFrame]:
    """Build a function that sends values along all edges except self-loops. Bundled self-loops are subtracted out."""
    without_self_loops = replace(edges, direct=edges.direct.where("src != dst"))
    bundled_self_loops = [
        materialize(bundles.loops().toDF("node")) for bundles in edges.bundles
    ]

    def send_messages(messages: DataFrame) -> DataFrame:
        messages = messages.toDF("node", "value")
        corrections = (
            self_loops.join(messages, "node").selectExpr("node", "-value AS value")
            for self_loops in bundled_self_loops
        )
        return union_all([without_self_loops.carry(messages, F.sum), *corrections])

    return send_messages
