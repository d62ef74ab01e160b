"""Shortest paths between many given pairs of nodes.

Runs a bidirectional BFS for all pairs at once, and pairs with a common endpoint share its search. A hub (a high-degree
node) would otherwise be expanded again by every search that reaches it. Searches therefore stop at hubs, and all that
reach a hub at the same depth continue as members of a single search from it, regardless of the number of hubs.

The highest-degree node also serves as a landmark: one BFS from it gives every pair its shortest path through that node.
The per-pair searches then exclude the landmark and only look for shorter paths.
"""

from contextlib import ExitStack
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    explode,
    expr,
    get,
    lit,
    reverse,
    sort_array,
    struct,
    transform,
    when,
)

from reelyard.operators.adjacency import Adjacency, NodeNumbers, has_non_integer_nodes
from reelyard.operators.concurrency import run_concurrently
from reelyard.operators.edges import Edges
from reelyard.operators.joins import (
    HOT_KEY_THRESHOLD,
    broadcast_if_small,
    lookup,
    repartition_for_fanout,
    union_all,
)
from reelyard.operators.lineage import (
    AppendOnlyTable,
    materialize_with_count,
    materialize,
    materialize_with_metrics,
    stored,
    store_with_metrics,
)

# With this many pairs or fewer, a full-graph BFS from a landmark costs more than it saves.
FEW_PAIRS_THRESHOLD = 4

# A search is identified by its origin node and the depth at which it started.
SEARCH_KEYS = ["origin", "start"]


def shortest_paths_between(
    edges: Edges,
    pairs: DataFrame,
    directed: bool = True,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Add an unweighted shortest `path`, or null if unreachable, to distinct `pairs` (src, dst) where src != dst."""
    if has_non_integer_nodes(edges):
        node_ids = NodeNumbers.of(edges, pairs)
        paths = shortest_paths_between(
            node_ids.in_edges(edges), node_ids.in_rows(pairs), directed, crowd
        )
        paths = paths.selectExpr(
            "src",
            "dst",
            "path IS NOT NULL AS connected",
            "nvl(path, array(src, dst)) AS path",
        )
        return node_ids.named_paths(paths).selectExpr(
            "path[0] AS src",
            "element_at(path, -1) AS dst",
            "if(connected, path, null) AS path",
        )
    with ExitStack() as stack:
        edge_sets = [edges, edges.reversed()] if directed else [edges.both_ways()]
        adjacencies = [
            stack.enter_context(Adjacency.of(edge_set, crowd)) for edge_set in edge_sets
        ]
        pairs, pair_count = materialize_with_count(pairs)
        landmarks = (
            _find_top_hub(adjacencies) if pair_count > FEW_PAIRS_THRESHOLD else []
        )
        known_paths = pairs.withColumn("path", when(lit(False), array("src")))
        if landmarks:
            known_paths = _get_paths_via_landmark(pairs, landmarks[0], adjacencies)
        return _shorten_paths(materialize(known_paths), adjacencies, landmarks, crowd)


def _shorten_paths(
    known: DataFrame, adjacencies: list[Adjacency], landmarks: list[int], crowd: int
) -> DataFrame:
    """Replace each path in `known` with a shorter one that avoids the landmarks, if one exists."""
    results = AppendOnlyTable(known.sparkSession)
    non_landmark_pairs = known.where(
        ~col("src").isin(landmarks) & ~col("dst").isin(landmarks)
    )
    pending, pending_count = materialize_with_count(
        non_landmark_pairs.selectExpr(
            "src", "dst", "array_size(path) - 1 AS hops"
        ).where(_can_improve_sql(1))
    )
    searches = {
        "src": _MultiSourceBfs(adjacencies[0], pending.select("src"), crowd),
        "dst": _MultiSourceBfs(adjacencies[-1], pending.select("dst"), crowd),
    }
    for hops in count(1):
        if not pending_count:
            break
        endpoint = "src" if hops % 2 else "dst"
        roots = broadcast_if_small(pending.select(endpoint).toDF("root"), pending_count)
        searches[endpoint].advance(~col("node").isin(landmarks), roots)
        pending_filter = f"meeting IS NULL AND {_can_improve_sql(hops + 1)}"
        pending, pending_count = results.add(
            _intersect_frontiers(pending.drop("meeting"), searches),
            returning=pending_filter,
        )
    if not results.row_count:
        return known
    improved = (
        results.read().where("meeting IS NOT NULL").select("src", "dst", "meeting.*")
    )
    for endpoint, bfs in searches.items():
        improved = bfs.with_path(improved, f"{endpoint}_lead")
    improved = improved.select(
        "src",
        "dst",
        _concat_paths(col("src_lead"), reverse("dst_lead")).alias("shorter"),
    )
    return known.join(improved, ["src", "dst"], "left").selectExpr(
        "src", "dst", "coalesce(shorter, path) AS path"
    )


class _MultiSourceBfs:
    """Level-synchronous breadth-first searches from multiple roots and from the hubs they reach.

    `frontier` holds each search's most recently reached `node`s and their paths from its origin (`value`). A `wide`
    search is partitioned across tasks. `members` maps each `root` to its searches, with the path to the search's
    origin (`lead`), its frontier `size` and, unless it is wide, its frontier `nodes` sorted by path.
    """

    def __init__(self, adjacency: Adjacency, roots: DataFrame, crowd: int):
        self._adjacency = adjacency
        self._crowd = crowd
        self.depth = 0
        self._reached = AppendOnlyTable(roots.sparkSession)
        initial_frontier = _init_frontier(
            roots.toDF("origin").distinct().withColumn("start", lit(0))
        )
        self.frontier, _ = self._reached.add(initial_frontier)
        self.members = self.frontier.selectExpr(
            "node AS root",
            *SEARCH_KEYS,
            "value AS lead",
            "1L AS size",
            "array(node) AS nodes",
        )
        self.any_wide = False

    def advance(self, node_filter: Column, roots: DataFrame) -> None:
        """Advance the searches for `roots` by one hop and drop all other searches."""
        members = self.members.drop("nodes").join(roots, "root", "left_semi")
        frontier = self.frontier
        if self.depth and self._adjacency.hub_edges:
            members = materialize(members.unionByName(self._joining(members)))
            hub_frontier = _init_frontier(
                members.where(col("start") == self.depth)
                .select(*SEARCH_KEYS)
                .distinct()
            )
            frontier = frontier.join(
                self._adjacency.hubs, "node", "left_anti"
            ).unionByName(hub_frontier)
        self.frontier, _ = self._reached.add(
            self._further(frontier, members).where(node_filter)
        )
        paths = sort_array(collect_list(when(~col("wide"), col("value"))))
        nodes = when(
            ~bool_or("wide"), transform(paths, lambda path: element_at(path, -1))
        )
        frontier_sizes = self.frontier.groupBy(*SEARCH_KEYS).agg(
            F.count("*").alias("size"), nodes.alias("nodes")
        )
        self.members, metrics = store_with_metrics(
            lookup(members.drop("size"), frontier_sizes, SEARCH_KEYS, "left"),
            wide=expr("count_if(size > 0 AND nodes IS NULL)"),
        )
        self.any_wide = metrics["wide"] > 0
        self.depth += 1

    def with_path(self, intersections: DataFrame, path_col: str) -> DataFrame:
        """Extend each path in `path_col`, which ends at a search's origin, to the `node` that search reached.

        Only extensions of two or more edges require a lookup.
        """
        extension = coalesce("value", array_distinct(array("origin", "node")))
        return (
            intersections.withColumns(
                {"origin": element_at(path_col, -1), "start": array_size(path_col) - 1}
            )
            .join(
                self._reached.read().where("array_size(value) > 2"),
                ["node", *SEARCH_KEYS],
                "left",
            )
            .withColumn(path_col, _concat_paths(col(path_col), extension))
            .select(*intersections.columns)
        )

    def _joining(self, members: DataFrame) -> DataFrame:
        """Return the roots that just reached a hub for the first time, as members of the search starting there."""
        frontier_hubs = self.frontier.join(self._adjacency.hubs, "node", "left_semi")
        return (
            members.join(frontier_hubs, SEARCH_KEYS)
            .groupBy("root", col("node").alias("origin"))
            .agg(F.min(_concat_paths(col("lead"), col("value"))).alias("lead"))
            .join(members, ["root", "origin"], "left_anti")
            .withColumns({"start": lit(self.depth), "size": lit(1)})
        )

    def _further(self, frontier: DataFrame, members: DataFrame) -> DataFrame:
        """Compute the next frontier for the searches in `members`.

        A narrow search receives whole adjacency lists and deduplicates them within one task. A search is wide if it
        may reach too many nodes for one task, or if it started at a hub.
        """
        adjacency = self._adjacency
        active_searches, metrics = materialize_with_metrics(
            members.where("size > 0").select(*SEARCH_KEYS, "size").distinct(),
            searches=F.count("*"),
            nodes=F.sum("size"),
        )
        is_wide = (
            (col("size") > self._crowd)
            | (col("start") > 0)
            | lit(bool(adjacency.crowded.bundles))
        )
        active_searches = broadcast_if_small(
            active_searches.select(*SEARCH_KEYS, is_wide.alias("wide")),
            metrics["searches"],
        )
        frontier = (
            frontier.drop("wide")
            .join(active_searches, SEARCH_KEYS)
            .select("node", "value", *SEARCH_KEYS, "wide")
        )
        batches = expr(
            "if(wide, transform(neighbours, neighbour -> array(neighbour)), array(neighbours))"
        )
        singleton_batch = {"nodes": array("node")}
        messages = [
            frontier.join(adjacency.lists, "node").withColumn(
                "nodes", explode(batches)
            ),
            adjacency.crowded.carry(frontier, F.min).withColumns(
                singleton_batch | {"wide": lit(True)}
            ),
            self._reached.read()
            .drop("wide")
            .join(active_searches, SEARCH_KEYS)
            .withColumns(singleton_batch | {"value": lit(None)}),
        ]
        messages = union_all(
            df.selectExpr(
                *SEARCH_KEYS, "if(wide, nodes[0], null) AS share", "nodes", "value"
            )
            for df in messages
        )
        expected_rows = (
            (metrics["nodes"] or 0) * adjacency.fan_out
            + adjacency.hub_edges
            + self._reached.row_count
        )
        return (
            repartition_for_fanout(
                messages, *SEARCH_KEYS, "share", expected_rows=expected_rows
            )
            .select(explode("nodes").alias("node"), "value", *SEARCH_KEYS, "share")
            .groupBy(*SEARCH_KEYS, "node", "share")
            .agg(
                F.min("value").alias("value"),
                bool_or(col("value").isNull()).alias("met_before"),
            )
            .where("NOT met_before AND node != origin")
            .selectExpr(
                "node",
                "array_append(value, node) AS value",
                *SEARCH_KEYS,
                "share IS NOT NULL AS wide",
            )
        )


def _init_frontier(searches: DataFrame) -> DataFrame:
    return searches.selectExpr(
        "origin AS node", "array(origin) AS value", *SEARCH_KEYS, "false AS wide"
    )


def _find_top_hub(adjacencies: list[Adjacency]) -> list[int]:
    """Return a list containing the highest-degree hub, or an empty list if there are no hubs."""
    degrees = (
        union_all(adjacency.crowded.direct for adjacency in adjacencies)
        .groupBy("src")
        .count()
    )
    return [row.src for row in degrees.orderBy(desc("count"), "src").take(1)]


def _get_paths_via_landmark(
    pairs: DataFrame, landmark: int, adjacencies: list[Adjacency]
) -> DataFrame:
    spark = pairs.sparkSession
    root = lit(landmark).cast(pairs.schema["src"].dataType)

    def build_bfs_tree(adjacency: Adjacency) -> DataFrame:
        visited = AppendOnlyTable(spark)
        frontier, frontier_size = visited.add(
            spark.range(1).select(root, array(root)).toDF("node", "value")
        )
        while frontier_size:
            frontier, frontier_size = visited.add(
                adjacency.carry(frontier)
                .groupBy("node")
                .agg(array_append(F.min("value"), col("node")).alias("value"))
                .join(visited.read(), "node", "left_anti")
            )
        return visited.read()

    trees = run_concurrently(
        spark, *(partial(build_bfs_tree, adjacency) for adjacency in adjacencies)
    )
    return (
        pairs.join(trees[-1].toDF("src", "inward"), "src", "left")
        .join(trees[0].toDF("dst", "outward"), "dst", "left")
        .select(
            "src", "dst", _concat_paths(reverse("inward"), col("outward")).alias("path")
        )
    )


def _intersect_frontiers(
    pairs: DataFrame, searches: dict[str, _MultiSourceBfs]
) -> DataFrame:
    """Return pairs with an active search at both endpoints, setting `meeting` where their frontiers intersect."""
    keys = pairs.columns
    # Join the shallower side first, because the first side's frontier nodes are shuffled with every pair.
    for endpoint, bfs in sorted(searches.items(), key=lambda item: item[1].depth):
        prefixed_cols = (
            f"{name} AS {endpoint}_{name}"
            for name in (*SEARCH_KEYS, "lead", "size", "nodes")
        )
        pairs = pairs.join(
            bfs.members.where("size > 0").selectExpr(
                f"root AS {endpoint}", *prefixed_cols
            ),
            endpoint,
        )
    intersections = [
        pairs.withColumn("node", get(array_intersect("src_nodes", "dst_nodes"), 0))
    ]
    if any(bfs.any_wide for bfs in searches.values()):
        nodes_if_wide = {
            f"{endpoint}_nodes": when(col("wide"), col(f"{endpoint}_nodes"))
            for endpoint in searches
        }
        pairs = stored(
            intersections[0]
            .withColumn("wide", expr("src_nodes IS NULL OR dst_nodes IS NULL"))
            .withColumns(nodes_if_wide)
        )
        intersections = [
            pairs,
            _intersect_wide_frontiers(pairs.where("wide").drop("node"), searches),
        ]
    meeting_point = when(
        col("node").isNotNull(), struct("src_lead", "node", "dst_lead")
    ).alias("meeting")
    meeting_points = union_all(df.select(*keys, meeting_point) for df in intersections)
    return meeting_points.groupBy(*keys).agg(F.min("meeting").alias("meeting"))


def _intersect_wide_frontiers(
    pairs: DataFrame, searches: dict[str, _MultiSourceBfs]
) -> DataFrame:
    """Given search pairs with at least one wide side, return those whose frontiers share a `node`.

    Each pair of searches is compared once for all their members. The narrow frontier (or the smaller one, if both are
    wide) is expanded into rows and joined to the other.
    """
    search_pair_keys = [
        f"{endpoint}_{name}" for endpoint in searches for name in SEARCH_KEYS
    ]
    wide_frontiers = union_all(
        bfs.frontier.where("wide").select(
            "node", *SEARCH_KEYS, lit(endpoint == "src").alias("forward")
        )
        for endpoint, bfs in searches.items()
    )
    join_key_exprs = {
        name: expr(f"if(forward, src_{name}, dst_{name})") for name in SEARCH_KEYS
    }
    search_pairs = pairs.selectExpr(
        *search_pair_keys,
        "src_nodes IS NOT NULL OR dst_nodes IS NULL AND src_size <= dst_size AS forward",
        "coalesce(src_nodes, dst_nodes) AS nodes",
    ).distinct()
    exploded_frontiers = [
        search_pairs.withColumn("node", explode("nodes")),
        search_pairs.where("nodes IS NULL")
        .withColumns(join_key_exprs)
        .join(wide_frontiers, [*SEARCH_KEYS, "forward"]),
    ]
    intersections = (
        union_all(
            df.selectExpr(*search_pair_keys, "node", "NOT forward AS forward")
            for df in exploded_frontiers
        )
        .withColumns(join_key_exprs)
        .join(wide_frontiers, ["node", *SEARCH_KEYS, "forward"])
        .groupBy(*search_pair_keys)
        .agg(F.min("node").alias("node"))
    )
    return lookup(pairs, intersections, search_pair_keys)


def _can_improve_sql(hops: int) -> str:
    return f"(hops IS NULL OR hops > {hops})"


def _concat_paths(first: Column, second: Column) -> Column:
    return concat(first, F.slice(second, 2, array_size(second)))
