"""Connected and strongly connected components of edges (src, dst) between BIGINT nodes.

Both algorithms prioritize nodes by a hash of their id, so no id ordering degrades them to one node per iteration.
Hashing a single BIGINT is collision-free, so priorities never tie.
"""

from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from reelyard.operators.joins import broadcast_if_small, lookup, union_all
from reelyard.operators.lineage import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)

# Maximum number of edges in a subgraph that is searched locally within one task.
SMALL_SUBGRAPH_MAX_EDGES = 20_000

PriorityFn = Callable[[str], Column]


def labels_to_groups(labels: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Return each `node` with its `group` (the smallest member id) and the group's `size`.

    Each label in `labels` (node, label) must be the id of a labelled node. Unlabelled `nodes` (node) become singletons.
    """
    if nodes is not None:
        labels = nodes.join(labels, "node", "left").selectExpr(
            "node", "coalesce(label, node) AS label"
        )
    members = materialize(labels)
    groups = members.groupBy("label").agg(
        F.min("node").alias("group"), F.count("*").alias("size")
    )
    return lookup(members, groups, "label").select("node", "group", "size")


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component `label` to each `node` that has an edge, ignoring edge direction.

    Each iteration merges every node into the one with the smallest hash among itself and its neighbours, then repeats
    on the contracted graph until no edges remain.
    """
    contractions = []
    edges = materialize(edges.select("src", "dst"))
    for step in count(1):
        min_endpoint = when(
            _seeded_hash("src", step) < _seeded_hash("dst", step), col("src")
        ).otherwise(col("dst"))
        mapping, node_count = materialize_with_count(
            edges.select(
                explode(array("src", "dst")).alias("node"), min_endpoint.alias("label")
            )
            .groupBy("node")
            .agg(min_by("label", _seeded_hash("label", step)).alias("label"))
        )
        contractions.append((mapping, node_count))
        contracted = _join_endpoint_labels(
            edges, broadcast_if_small(mapping, node_count)
        ).where("src_label != dst_label")
        edges, edge_count = materialize_with_count(
            contracted.selectExpr(
                "least(src_label, dst_label) AS src",
                "greatest(src_label, dst_label) AS dst",
            ).distinct(),
            step,
        )
        if not edge_count:
            break
    labels, node_count = contractions.pop()
    for mapping, mapping_count in reversed(contractions):
        final_labels = broadcast_if_small(labels.toDF("label", "final"), node_count)
        labels = mapping.join(final_labels, "label", "left").selectExpr(
            "node", "coalesce(final, label) AS label"
        )
        node_count = mapping_count
    return labels


def cyclic_components(
    edges: DataFrame, max_local_edges: int = SMALL_SUBGRAPH_MAX_EDGES
) -> DataFrame:
    """Assign a strongly connected component (SCC) `label` to each `node` on a cycle.

    Nodes in an SCC share the same minimum-priority ancestor, so that label partitions the graph into subgraphs.
    Small subgraphs are solved by a local depth-first search. In a large one, the nodes that can reach that ancestor
    form an SCC, and the remainder is partitioned again. Edges must be distinct and should be materialized.
    """
    self_loops = edges.where("src = dst").selectExpr("src AS node", "src AS label")
    edges = edges.where("src != dst")
    small_subgraphs, components = [], []
    for step in count():
        # The first iteration uses raw ids, which resolves a graph in one pass if its edges mostly point to smaller ids.
        priority = partial(_seeded_hash, seed=step) if step else col
        subgraphs = _filter_same_label_edges(
            edges, _label_by_min_ancestor(edges, priority)
        )
        sizes = subgraphs.groupBy("label").agg(
            (F.count("*") > max_local_edges).alias("large")
        )
        subgraphs, metrics = materialize_with_metrics(
            lookup(subgraphs, sizes, "label"), step, large_edges=count_if("large")
        )
        small_subgraphs.append(
            subgraphs.where("NOT large").select("label", "src", "dst")
        )
        if not metrics["large_edges"]:
            break
        large_subgraphs = subgraphs.where("large").selectExpr(
            "src", "dst", "label AS root"
        )
        min_descendants = _label_by_min_ancestor(
            large_subgraphs.selectExpr("dst AS src", "src AS dst"), priority
        )
        labelled_edges = materialize(
            _filter_same_label_edges(large_subgraphs, min_descendants)
        )
        components.append(
            labelled_edges.where("label = root").selectExpr("src AS node", "label")
        )
        edges = labelled_edges.where("label != root").select("src", "dst")

    components.append(_find_local_sccs(union_all(small_subgraphs)))
    scc_labels = (
        union_all(components).groupBy("node").agg(F.min("label").alias("shared"))
    )
    return scc_labels.join(self_loops, "node", "full").selectExpr(
        "node", "coalesce(shared, label) AS label"
    )


def _find_local_sccs(subgraphs: DataFrame) -> DataFrame:
    """Find the multi-node SCCs within each subgraph (label, src, dst) using path-based depth-first search.

    The helpers are nested so they are serialized with the task and executors don't need this library installed.
    """

    def iter_sccs(adjacency):
        # `stack_index` is each node's position in `node_stack`; `boundaries` splits it into strongly connected runs.
        stack_index = {}
        node_stack = []
        boundaries = []
        call_stack = [(None, iter(adjacency))]
        while call_stack:
            node, neighbours = call_stack[-1]
            for neighbour in neighbours:
                if neighbour not in stack_index:
                    stack_index[neighbour] = len(node_stack)
                    boundaries.append(len(node_stack))
                    node_stack.append(neighbour)
                    call_stack.append((neighbour, iter(adjacency.get(neighbour, ()))))
                    break
                while (
                    stack_index[neighbour] is not None
                    and boundaries[-1] > stack_index[neighbour]
                ):
                    boundaries.pop()
            else:
                call_stack.pop()
                if call_stack and boundaries[-1] == stack_index[node]:
                    members = node_stack[boundaries[-1] :]
                    del node_stack[boundaries.pop() :]
                    stack_index.update(dict.fromkeys(members))
                    yield members

    def label_partition(batches):
        from itertools import groupby

        import pyarrow

        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for _, edges in groupby(rows, key=lambda row: row[0]):
            adjacency = {
                src: [row[2] for row in src_rows]
                for src, src_rows in groupby(edges, key=lambda row: row[1])
            }
            labels = {}
            for members in iter_sccs(adjacency):
                if len(members) > 1:
                    labels.update(dict.fromkeys(members, min(members)))
            if labels:
                yield pyarrow.record_batch(
                    {"node": list(labels), "label": list(labels.values())}
                )

    return (
        subgraphs.repartition("label")
        .sortWithinPartitions("label", "src")
        .mapInArrow(label_partition, "node LONG, label LONG")
    )


def _label_by_min_ancestor(edges: DataFrame, priority: PriorityFn) -> DataFrame:
    """Label each node with the node of minimum `priority` among itself and its ancestors.

    Labels propagate along the edges and along two shortcuts: from a node's current label, and from a `far` ancestor
    whose distance doubles each iteration (pointer jumping). Long chains therefore converge in few iterations.
    """
    candidates = edges.selectExpr(
        "stack(3, src, src, src, null, dst, dst, dst, null, dst, src, dst, src) AS (node, label, old, far)"
    )
    for step in count(1):
        state, metrics = materialize_with_metrics(
            candidates.groupBy("node").agg(
                min_by("label", priority("label")).alias("label"),
                F.max("old").alias("old"),
                F.max("far").alias("far"),
            ),
            step,
            nodes=F.count("*"),
            changed=count_if(col("label") != col("old")),
        )
        state_lookup = broadcast_if_small(state, metrics["nodes"])
        if not metrics["changed"]:
            return state_lookup.select("node", "label")
        shortcuts = state.selectExpr(
            "stack(2, label, false, far, true) AS (src, from_far)", "node AS dst"
        )
        messages = (
            shortcuts.unionByName(edges.withColumn("from_far", lit(False)))
            .join(state_lookup.selectExpr("node AS src", "label", "far"), "src")
            .selectExpr(
                "dst AS node",
                "label",
                "bigint(null) AS old",
                "if(from_far, far, null) AS far",
            )
        )
        candidates = messages.unionByName(
            state.selectExpr("node", "label", "label AS old", "bigint(null) AS far")
        )


def _seeded_hash(column: str, seed: int) -> Column:
    return xxhash64(lit(seed), column)


def _join_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return edges.join(labels.toDF("src", "src_label"), "src").join(
        labels.toDF("dst", "dst_label"), "dst"
    )


def _filter_same_label_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        _join_endpoint_labels(edges, labels)
        .where("src_label = dst_label")
        .selectExpr(*edges.columns, "src_label AS label")
    )
