"""Episode dependency analysis. An episode links to the episodes in which the events it mentions happened.

A reference text with many episodes on both sides, such as a placeholder, produces a Cartesian product of links.
Analyses that return one row per episode never materialize those pairs; see `Edges`.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    sort_array,
    substring_index,
)

from reelyard.graph import timeline
from reelyard.graph.model import Graph, build_reference_edges
from reelyard.operators import reach
from reelyard.operators.components import cyclic_components, labels_to_groups
from reelyard.operators.concurrency import run_concurrently
from reelyard.operators.edges import Edges, is_bundle
from reelyard.operators.joins import (
    HOT_KEY_THRESHOLD,
    flagged,
    lookup,
    filter_by_ids,
    union_all,
)
from reelyard.operators.lineage import (
    materialize,
    materialize_all,
    materialize_with_metrics,
)
from reelyard.operators.pagerank import pagerank
from reelyard.operators.pair_paths import shortest_paths_between
from reelyard.operators.ranking import top_k

ROUTE_TYPES = ("references", "any")


def collect_reference_episodes(graph: Graph) -> DataFrame:
    """Return each reference with ascending arrays of the episodes it happened in and the episodes that mention it."""
    references = graph.references
    for column, edges in (
        ("happened_in", graph.happened_in),
        ("mentioned_by", graph.mentions),
    ):
        episode_lists = edges.groupBy("reference_id").agg(
            sort_array(collect_list("episode_id")).alias(column)
        )
        references = references.join(episode_lists, "reference_id", "left").withColumn(
            column, coalesce(column, array())
        )
    return references.drop("reference_id")


def reference_details(
    graph: Graph, episode_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return one row per combination of referencing episode, reference and referenced episode."""
    edges = filter_by_ids(
        _build_reference_edges_with_text(graph), "episode_id", episode_ids
    )
    return _with_episode_details(edges, graph, "other_id").select(
        "episode_id", "reference_text", "other_id", "season", "number", "title"
    )


def described_links(graph: Graph) -> DataFrame:
    """Return each link with its reference count, first reference text in sort order, and target episode details."""
    links = (
        _build_reference_edges_with_text(graph)
        .groupBy("episode_id", "other_id")
        .agg(
            count("*").alias("reference_count"),
            F.min("reference_text").alias("first_text"),
        )
    )
    return _with_episode_details(links, graph, "other_id")


def get_most_referenced_episodes(graph: Graph, k: int = 10) -> DataFrame:
    """Return the top `k` episodes by the number of references that happened in them."""
    reference_counts = graph.happened_in.groupBy("episode_id").agg(
        count("*").alias("reference_count")
    )
    episodes_with_counts = graph.episodes.join(
        reference_counts, "episode_id", "left"
    ).fillna({"reference_count": 0})
    return top_k(
        episodes_with_counts, [desc("reference_count"), "episode_id"], k
    ).select("place", "episode_id", "season", "number", "title", "reference_count")


def find_episodes_without_references(graph: Graph) -> DataFrame:
    """Return episodes that mention no references or in which no referenced event happened."""
    return (
        graph.episodes.transform(
            flagged, graph.mentions.select("episode_id").distinct(), "mentions"
        )
        .transform(flagged, graph.happened_in.select("episode_id").distinct(), "hosts")
        .selectExpr(
            "episode_id",
            "title",
            "NOT mentions AS mentions_none",
            "NOT hosts AS hosts_none",
        )
        .where("mentions_none OR hosts_none")
    )


def compute_prerequisite_distances(
    graph: Graph, episode_ids: DataFrame | None = None, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return (episode_id, prerequisite_id, hops) for every episode reachable from all or the given episodes."""
    return reach.shortest_distances(
        _build_episode_links(graph, crowd), episode_ids
    ).toDF("episode_id", "prerequisite_id", "hops")


def episode_prerequisites(
    graph: Graph, episode_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return each episode's transitive prerequisites. An episode is its own prerequisite only if it is in a cycle."""
    start_nodes = (
        None
        if episode_ids is None
        else _get_episode_nodes(graph).where(col("node").isin(list(episode_ids)))
    )
    return _with_episode_details(
        compute_prerequisite_distances(graph, start_nodes), graph, "prerequisite_id"
    )


def find_shortest_reference_paths(
    graph: Graph, target_id: int, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Find a shortest path along reference links to the target from every other episode that can reach it."""
    paths = reach.shortest_paths_to(
        _build_episode_links(graph, crowd),
        _get_episode_nodes(graph).where(col("node") == target_id),
    )
    return paths.where("hops > 0").toDF("episode_id", "hops", "path")


def find_shortest_connection_paths(
    graph: Graph, target_id: int, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Find a shortest undirected path over all story edges to the target from every other connected episode.

    Node ids combine a label and a key, such as 'Episode:12' or 'Person:Ada'.
    """
    target = (
        _get_episode_nodes(graph)
        .where(col("node") == target_id)
        .select(_format_node_id("Episode", "node").alias("node"))
    )
    edges = _build_story_edges(graph, *_reference_edges(graph, crowd))
    return (
        reach.shortest_paths_to(
            edges, target, directed=False, wanted=col("node").startswith("Episode:")
        )
        .where("hops > 0")
        .select(_parse_episode_id("node").alias("episode_id"), "hops", "path")
    )


def find_shortest_pair_paths(
    graph: Graph,
    pairs: DataFrame,
    route_types: Sequence[str] = ROUTE_TYPES,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Find a shortest path per route type for each distinct (from_id, to_id) in `pairs`, excluding self-pairs.

    'references' follows directed reference links; 'any' uses all story edges as undirected. Node ids are formatted as
    in `find_shortest_connection_paths`. If no path exists, `hops` and `path` are null.
    """
    if not route_types or not set(route_types) <= set(ROUTE_TYPES):
        raise ValueError(f"the routes must be among {ROUTE_TYPES}")
    episode_nodes = _get_episode_nodes(graph)
    pairs = pairs.select("from_id", "to_id").where("from_id != to_id").distinct()
    pairs = lookup(
        lookup(pairs, episode_nodes.toDF("from_id"), "from_id"),
        episode_nodes.toDF("to_id"),
        "to_id",
    )
    pairs = materialize(
        pairs.select(
            _format_node_id("Episode", "from_id").alias("src"),
            _format_node_id("Episode", "to_id").alias("dst"),
        )
    )
    links, reference_edges = _reference_edges(graph, crowd)

    def find_paths(route_type: str) -> DataFrame:
        directed = route_type == "references"
        edges = links if directed else _build_story_edges(graph, links, reference_edges)
        return shortest_paths_between(edges, pairs, directed, crowd).select(
            _parse_episode_id("src").alias("from_id"),
            _parse_episode_id("dst").alias("to_id"),
            lit(route_type).alias("route"),
            (array_size("path") - 1).alias("hops"),
            "path",
        )

    return union_all(
        run_concurrently(
            pairs.sparkSession,
            *(
                partial(find_paths, route_type)
                for route_type in dict.fromkeys(route_types)
            ),
        )
    )


def longest_prerequisite_chains(
    graph: Graph, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return the length and first hop of each episode's longest prerequisite chain with strictly decreasing ids."""
    nodes = _get_episode_nodes(graph)
    chains, metrics = materialize_with_metrics(
        reach.longest_descending_paths(nodes, _build_episode_links(graph, crowd)),
        longest=F.max("length"),
    )
    return (
        nodes.join(chains, "node", "left")
        .selectExpr(
            "node AS episode_id",
            "coalesce(length, 0) AS chain_length",
            "first_step AS next_id",
        )
        .withColumn("is_longest", col("chain_length") == (metrics["longest"] or 0))
    )


def reference_cycles(graph: Graph, crowd: int = HOT_KEY_THRESHOLD) -> DataFrame:
    """Find groups of episodes with circular dependencies, which no viewing order can satisfy."""
    components = cyclic_components(
        _build_episode_links(graph, crowd).with_bundles_as_nodes()
    ).where(~is_bundle("node"))
    return labels_to_groups(components).toDF("episode_id", "group_id", "group_size")


def compute_episode_pagerank(
    graph: Graph,
    iterations: int = 20,
    damping: float = 0.85,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Compute each episode's PageRank and in-degree over the reference links, excluding self-loops."""
    ranks = pagerank(
        _get_episode_nodes(graph),
        _build_episode_links(graph, crowd),
        iterations,
        damping,
    )
    return ranks.toDF("episode_id", "in_links", "influence")


def _get_episode_nodes(graph: Graph) -> DataFrame:
    return graph.episodes.selectExpr("episode_id AS node")


def _build_episode_links(graph: Graph, crowd: int) -> Edges:
    return _build_links_via_references(graph.mentions, graph.happened_in, crowd)


def _build_links_via_references(
    mentions: DataFrame, happened_in: DataFrame, crowd: int
) -> Edges:
    return Edges.through(
        mentions.selectExpr("episode_id AS src", "reference_id AS via"),
        happened_in.selectExpr("reference_id AS via", "episode_id AS dst"),
        crowd,
    )


def _reference_edges(graph: Graph, crowd: int) -> tuple[Edges, DataFrame]:
    """Return episode links with labelled node ids and all reference-to-episode edges, scanning each input once."""
    mentions, happened_in = materialize_all(graph.mentions, graph.happened_in)
    links = _build_links_via_references(mentions, happened_in, crowd).renamed(
        partial(_format_node_id, "Episode")
    )
    return links, mentions.unionByName(happened_in)


def _build_story_edges(graph: Graph, links: Edges, reference_edges: DataFrame) -> Edges:
    episodes = materialize(graph.episodes.select("episode_id", "season"))
    next_episodes, next_seasons = run_concurrently(
        episodes.sparkSession,
        lambda: timeline.build_successor_edges(episodes, "episode_id", "next_id"),
        lambda: timeline.build_successor_edges(
            episodes.select("season").dropna().distinct(), "season", "next_season"
        ),
    )
    episode_references = lookup(reference_edges, graph.references, "reference_id")
    episode_edge_specs = [
        (next_episodes, _format_node_id("Episode", "next_id")),
        (episodes.dropna(), _format_node_id("Season", "season")),
        (graph.appearances, _format_node_id("Character", "character_name")),
        (graph.topic_links, _format_node_id("Topic", "topic_id")),
        (graph.directed.unionByName(graph.wrote), _format_node_id("Person", "person")),
        (episode_references, _format_node_id("Reference", "reference_text")),
    ]
    edge_dfs = [
        df.select(_format_node_id("Episode", "episode_id"), dst)
        for df, dst in episode_edge_specs
    ]
    edge_dfs.append(
        next_seasons.select(
            _format_node_id("Season", "season"),
            _format_node_id("Season", "next_season"),
        )
    )
    return links.plus(union_all(df.toDF("src", "dst") for df in edge_dfs))


def _build_reference_edges_with_text(graph: Graph) -> DataFrame:
    return build_reference_edges(
        graph.mentions, graph.happened_in.join(graph.references, "reference_id")
    )


def _with_episode_details(df: DataFrame, graph: Graph, id_column: str) -> DataFrame:
    """Append the season, number and title of the episode identified by `id_column`."""
    details = graph.episodes.select(
        col("episode_id").alias(id_column), "season", "number", "title"
    )
    return lookup(df, details, id_column).select(
        *df.columns, "season", "number", "title"
    )


def _format_node_id(label: str, key: str) -> Column:
    return concat(lit(f"{label}:"), col(key).cast("string"))


def _parse_episode_id(node_column: str) -> Column:
    return substring_index(node_column, ":", -1).try_cast("bigint")
