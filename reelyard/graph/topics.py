"""Topic weights, topic co-occurrence and topic-based episode similarity."""

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    asc_nulls_last,
    col,
    collect_list,
    count,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from reelyard.graph.model import Graph
from reelyard.operators.concurrency import run_concurrently
from reelyard.operators.joins import HOT_KEY_THRESHOLD, lookup, filter_by_ids
from reelyard.operators.lineage import (
    materialize_with_count,
    materialize,
    materialize_all,
)
from reelyard.operators.overlap import find_top_overlaps
from reelyard.operators.ranking import add_row_numbers
from reelyard.operators.sets import find_similar_sets


def compute_topic_weights(graph: Graph) -> DataFrame:
    """Compute each linked topic's rarity weight as 1 - link count / episode count. The weight can be negative."""
    link_counts = graph.topic_links.groupBy("topic_id").agg(count("*").alias("times"))
    return graph.topics.join(link_counts, "topic_id").withColumn(
        "weight", _rarity_weight(graph.episodes.count())
    )


def find_cooccurring_topics(graph: Graph, label: str) -> DataFrame:
    """Return the episodes that have a topic with exactly this label, each with its other topics sorted by id."""
    distinct_links = graph.topic_links.select("episode_id", "topic_id").distinct()
    topics = materialize(lookup(distinct_links, graph.topics, "topic_id"))
    matches_label = col("label").eqNullSafe(label)
    other_topics = sort_array(
        collect_list(when(~matches_label, struct("topic_id", "label")))
    )
    return (
        lookup(
            topics,
            topics.where(matches_label).select("episode_id").distinct(),
            "episode_id",
            "left_semi",
        )
        .groupBy("episode_id")
        .agg(other_topics.alias("others"))
        .join(graph.episodes, "episode_id")
        .selectExpr(
            "episode_id",
            "title",
            "others.topic_id AS other_topic_ids",
            "others.label AS other_labels",
        )
    )


def weighted_similar_episodes(
    graph: Graph,
    k: int = 10,
    episode_ids: Sequence[int] | None = None,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return the top `k` similar episodes by total match weight, for all episodes or only those in `episode_ids`.

    A match is a pair of distinct links to the same topic, so an episode with two scores for a topic matches itself.
    Weights are ranked as integer multiples of 1 / episode count, which keeps ties exact.
    """
    (titles, episode_count), links, labels = run_concurrently(
        graph.episodes.sparkSession,
        lambda: materialize_with_count(
            graph.episodes.selectExpr("episode_id AS target", "title")
        ),
        lambda: materialize(_count_topic_links(graph)),
        lambda: materialize(graph.topics.toDF("feature", "label")),
    )
    link_counts = links.groupBy("feature").agg(F.sum("links").alias("times"))
    probes = materialize(
        lookup(
            filter_by_ids(links, "probe", episode_ids), link_counts, "feature"
        ).withColumns(
            {
                "weight": col("links") * (episode_count - col("times")),
                "own": col("probe"),
            }
        )
    )
    targets = links.toDF("target", "feature", "count")

    def build_entry(topic: Column) -> Column:
        return struct(
            topic["label"].alias("label"),
            _rarity_weight(episode_count, topic["times"]).alias("weight"),
        )

    return (
        find_top_overlaps(probes, targets, k, crowd, labels)
        .withColumn("topics", _repeat_per_match(build_entry))
        .transform(_with_titles, titles)
        .select(
            col("probe").alias("episode_id"),
            "place",
            col("target").alias("other_id"),
            col("title").alias("other_title"),
            try_divide("score", lit(episode_count)).alias("score"),
            "topics",
        )
    )


def similar_titles(
    graph: Graph,
    k: int = 10,
    episode_ids: Sequence[int] | None = None,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return the top `k` titles by match count for all or the given episodes. Matches are summed per title."""
    episodes, links, labels = materialize_all(
        graph.episodes.selectExpr("episode_id AS probe", "struct(title) AS name"),
        _count_topic_links(graph),
        graph.topics.toDF("feature", "label"),
    )
    # Encode each title as its alphabetical rank, which is much cheaper to shuffle than the string.
    title_ranks = add_row_numbers(
        episodes.select("name").distinct(), [asc_nulls_last("name.title")], "own"
    )
    title_links = materialize(
        links.join(lookup(episodes, title_ranks, "name").drop("name"), "probe")
    )
    probes = filter_by_ids(title_links, "probe", episode_ids).withColumn(
        "weight", col("links")
    )
    targets = materialize(
        title_links.groupBy(col("own").alias("target"), "feature").agg(
            F.sum("links").alias("count")
        )
    )
    return (
        find_top_overlaps(probes, targets, k, crowd, labels)
        .withColumn(
            "topics",
            sort_array(array_compact(_repeat_per_match(lambda topic: topic["label"]))),
        )
        .transform(_with_titles, title_ranks.withColumnRenamed("own", "target"))
        .selectExpr(
            "probe AS episode_id",
            "place",
            "name.title AS other_title",
            "score AS times",
            "topics",
        )
    )


def find_similar_episode_pairs(
    graph: Graph, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Return all episode pairs whose topic sets have a Jaccard similarity of at least `threshold`."""
    episode_topics = materialize(
        graph.topic_links.selectExpr(
            "episode_id AS id", "topic_id AS element"
        ).distinct()
    )
    return find_similar_sets(episode_topics, threshold).toDF(
        "episode_id", "other_id", "shared_topics", "similarity"
    )


def _rarity_weight(episode_count: int, link_count: Column | str = "times") -> Column:
    return 1 - try_divide(link_count, lit(episode_count))


def _count_topic_links(graph: Graph) -> DataFrame:
    return (
        graph.topic_links.groupBy("episode_id", "topic_id")
        .count()
        .toDF("probe", "feature", "links")
    )


def _repeat_per_match(build_entry: Callable[[Column], Column]) -> Column:
    """Build an array with an entry for each topic in `shared`, repeated once per match on that topic."""

    def repeat_entry(topic: Column) -> Column:
        return array_repeat(
            build_entry(topic), (topic["links"] * topic["count"]).cast("int")
        )

    return flatten(transform("shared", repeat_entry))


def _with_titles(winners: DataFrame, titles: DataFrame) -> DataFrame:
    """Join titles to the top-k results. A shuffle hash join avoids sorting and spilling the many wide rows."""
    return winners.join(titles.hint("shuffle_hash"), "target")
