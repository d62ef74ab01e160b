"""Jobs that analyse episode order, credits, references and topics.

The input directory contains either the source records or a graph written by the load jobs.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelyard.graph import catalogue, friends, references, stored, timeline, topics
from reelyard.operators.joins import filter_by_ids
from reelyard.operators.lineage import materialize
from reelyard.plans.folders import open_graph, open_output


def find_episodes(
    spark: SparkSession,
    input_dir: str,
    episode_ids: Sequence[int] = (5, 6, 7),
    title: str | None = "Opening Night",
) -> DataFrame:
    """Look up episodes by a list of ids or by their exact title."""
    return catalogue.find_episodes(open_graph(spark, input_dir), episode_ids, title)


def catalogue_size(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the episodes and seasons as a sanity check after a load."""
    return catalogue.catalogue_size(open_graph(spark, input_dir))


def most_viewed_episodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the most viewed episode of each season and of the whole catalogue."""
    return catalogue.get_most_viewed_episodes(open_graph(spark, input_dir))


def episode_waits(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the edges from each episode to the next, and return the gaps between them in days."""
    gaps = materialize(timeline.episode_waits(open_graph(spark, input_dir).episodes))
    open_output(spark, output_dir).commit(
        replace={stored.NEXT_EPISODE: gaps.select("episode_id", "next_id")}
    )
    return gaps


def next_episodes(
    spark: SparkSession,
    input_dir: str,
    nearest: int = 0,
    farthest: int = 5,
    episode_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Build an up-next list for each episode: by default, the episode itself and the next five."""
    up_next = timeline.next_episodes(
        open_graph(spark, input_dir).episodes, nearest, farthest
    )
    return filter_by_ids(up_next, "episode_id", episode_ids)


def longest_wait(
    spark: SparkSession, input_dir: str, distances: Sequence[int] = (1, 5)
) -> DataFrame:
    """Find the longest time gap between episodes that are n positions apart, for each n in `distances`."""
    return timeline.find_longest_gaps(open_graph(spark, input_dir).episodes, distances)


def double_headers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find consecutive episodes that aired on the same day."""
    return timeline.find_same_day_episodes(open_graph(spark, input_dir).episodes)


def season_chain(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the seasons, link each to its episodes and to the next season, and write all three tables."""
    episodes = materialize(
        open_graph(spark, input_dir).episodes.select("episode_id", "season", "ts")
    )
    seasons = materialize(timeline.build_season_sequence(episodes))
    open_output(spark, output_dir).commit(
        replace={
            stored.SEASONS: seasons.select("season"),
            stored.IN_SEASON: episodes.select("episode_id", "season").dropna(),
            stored.NEXT_SEASON: seasons.select("season", "next_season").dropna(),
        }
    )
    return seasons


def season_breaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the gaps between the end of one season and the start of the next."""
    return timeline.rank_season_gaps(open_graph(spark, input_dir).episodes)


def many_writers(spark: SparkSession, input_dir: str, more_than: int = 2) -> DataFrame:
    """Find the episodes whose writer count exceeds `more_than`."""
    return catalogue.filter_episodes_by_writer_count(
        open_graph(spark, input_dir), more_than
    )


def writer_topics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count topic occurrences per writer."""
    return catalogue.count_topics_by_writer(open_graph(spark, input_dir))


def cowriter_topics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count topic occurrences per pair of co-writers."""
    return catalogue.cowriter_topics(open_graph(spark, input_dir))


def never_costarred(
    spark: SparkSession, input_dir: str, actor: str = "Semund Musepassen"
) -> DataFrame:
    """Find the characters, with their actors, who never shared an episode with the given actor."""
    return catalogue.find_non_costars(open_graph(spark, input_dir), actor)


def costar_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the characters that each actor has and has not shared an episode with."""
    return catalogue.costar_coverage(open_graph(spark, input_dir))


def reference_details(
    spark: SparkSession, input_dir: str, episode_ids: Sequence[int] | None = None
) -> DataFrame:
    """List the events that each episode references and the episodes in which they happened."""
    return references.reference_details(open_graph(spark, input_dir), episode_ids)


def derive_reference_links(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the direct links from each episode to those it references, and insert the new ones."""
    links = materialize(references.described_links(open_graph(spark, input_dir)))
    open_output(spark, output_dir).commit(
        insert={stored.REFERENCE_LINKS: links.select("episode_id", "other_id")}
    )
    return links


def most_referenced_episodes(
    spark: SparkSession, input_dir: str, k: int = 10
) -> DataFrame:
    """List the `k` episodes with the most referenced events."""
    return references.get_most_referenced_episodes(open_graph(spark, input_dir), k)


def episodes_without_references(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the episodes with no outgoing references or no incoming references."""
    return references.find_episodes_without_references(open_graph(spark, input_dir))


def episode_prerequisites(
    spark: SparkSession, input_dir: str, episode_ids: Sequence[int] | None = None
) -> DataFrame:
    """List each episode's prerequisites: the episodes it references directly or transitively."""
    return references.episode_prerequisites(open_graph(spark, input_dir), episode_ids)


def shortest_reference_path(
    spark: SparkSession, input_dir: str, target_id: int = 1
) -> DataFrame:
    """Find the shortest reference path from each episode to a target episode."""
    return references.find_shortest_reference_paths(
        open_graph(spark, input_dir), target_id
    )


def shortest_connection_path(
    spark: SparkSession, input_dir: str, target_id: int = 1
) -> DataFrame:
    """Find the shortest undirected path from each episode to a target episode over all edge types."""
    return references.find_shortest_connection_paths(
        open_graph(spark, input_dir), target_id
    )


def episode_pair_paths(
    spark: SparkSession,
    input_dir: str,
    pair: Sequence[int] | None = None,
    pairs_path: str | None = None,
    routes: Sequence[str] = references.ROUTE_TYPES,
) -> DataFrame:
    """Find shortest paths between pairs of episodes, along 'references' and over 'any' edge type.

    Pass either a single `pair` of ids or `pairs_path`, a Parquet table with `from_id` and `to_id` columns. By default,
    each user's favourite episode is paired with each friend's favourite.
    """
    graph = open_graph(spark, input_dir)
    if pair is None:
        pairs = (
            spark.read.parquet(pairs_path)
            if pairs_path
            else friends.get_favourite_episode_pairs(graph)
        )
    elif len(pair) == 2 and not pairs_path:
        pairs = spark.range(1).select(*map(lit, pair)).toDF("from_id", "to_id")
    else:
        raise ValueError("give either one pair of two ids or a table of pairs")
    return references.find_shortest_pair_paths(graph, pairs, routes)


def longest_prerequisite_chain(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the longest chain of earlier prerequisites for each episode."""
    return references.longest_prerequisite_chains(open_graph(spark, input_dir))


def reference_cycles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find groups of episodes with cyclic prerequisites, which no viewing order can satisfy."""
    return references.reference_cycles(open_graph(spark, input_dir))


def episode_influence(
    spark: SparkSession, input_dir: str, iterations: int = 20
) -> DataFrame:
    """Score each episode's centrality using PageRank over reference links."""
    return references.compute_episode_pagerank(open_graph(spark, input_dir), iterations)


def topic_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Weight each topic by its rarity across episodes."""
    return topics.compute_topic_weights(open_graph(spark, input_dir))


def topic_companions(
    spark: SparkSession, input_dir: str, label: str = "Divorce"
) -> DataFrame:
    """Find the episodes with the given topic and their co-occurring topics."""
    return topics.find_cooccurring_topics(open_graph(spark, input_dir), label)


def similar_episodes(
    spark: SparkSession,
    input_dir: str,
    k: int = 10,
    episode_ids: Sequence[int] | None = None,
) -> DataFrame:
    """List the `k` titles that share the most topics with each episode."""
    return topics.similar_titles(open_graph(spark, input_dir), k, episode_ids)


def weighted_similar_episodes(
    spark: SparkSession,
    input_dir: str,
    k: int = 10,
    episode_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Recommend the `k` most similar episodes for each episode by shared topics, weighting rare topics higher."""
    return topics.weighted_similar_episodes(
        open_graph(spark, input_dir), k, episode_ids
    )


def similar_episode_pairs(
    spark: SparkSession, input_dir: str, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Find all pairs of episodes in the catalogue whose topic similarity is at least `threshold`."""
    return topics.find_similar_episode_pairs(open_graph(spark, input_dir), threshold)
