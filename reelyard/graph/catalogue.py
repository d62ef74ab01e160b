"""Catalogue queries for episodes, writers and cast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    min_by,
    struct,
    when,
)

from reelyard.graph.model import Graph
from reelyard.operators.joins import HOT_KEY_THRESHOLD, lookup
from reelyard.operators.lineage import (
    materialize,
    materialize_all,
    materialize_with_metrics,
)
from reelyard.operators.ranking import top_k_per_group
from reelyard.operators.sets import compute_union_sizes


def find_episodes(
    graph: Graph, episode_ids: Sequence[int], title: str | None
) -> DataFrame:
    """Return episodes that match one of the given ids or the exact title."""
    matches_id = col("episode_id").isin(list(episode_ids))
    return graph.episodes.where(matches_id | (col("title") == title)).select(
        "episode_id",
        "title",
        "date_aired",
        when(matches_id, "id").otherwise("title").alias("matched_by"),
    )


def catalogue_size(graph: Graph) -> DataFrame:
    """Return a single row with the episode count, season count and episode id range."""
    return graph.episodes.agg(
        count("*").alias("episode_count"),
        count_distinct("season").alias("season_count"),
        F.min("episode_id").alias("first_episode_id"),
        F.max("episode_id").alias("last_episode_id"),
    )


def get_most_viewed_episodes(graph: Graph) -> DataFrame:
    """Return the most viewed episode of each season and flag the most viewed overall."""
    viewership = graph.episodes.where(col("viewers").isNotNull()).select(
        "episode_id", "season", "title", "viewers"
    )
    top_episodes, metrics = materialize_with_metrics(
        top_k_per_group(
            viewership, ["season"], [desc("viewers"), "episode_id"], 1
        ).drop("place"),
        best=min_by("episode_id", struct(-col("viewers"), "episode_id")),
    )
    return top_episodes.withColumn(
        "overall_best", col("episode_id") == lit(metrics["best"])
    )


def filter_episodes_by_writer_count(graph: Graph, threshold: int = 2) -> DataFrame:
    """Return episodes with more than `threshold` writers."""
    writer_counts = graph.wrote.groupBy("episode_id").agg(
        count("*").alias("writer_count")
    )
    above_threshold = writer_counts.where(col("writer_count") > threshold)
    return graph.episodes.join(above_threshold, "episode_id").select(
        "episode_id", "title", "writer_count"
    )


def count_topics_by_writer(graph: Graph) -> DataFrame:
    """Count topic links by label across each writer's episodes."""
    return (
        graph.wrote.join(_count_links_by_label(graph), "episode_id")
        .groupBy(col("person").alias("writer"), "label")
        .agg(F.sum("links").alias("times"))
    )


def cowriter_topics(graph: Graph) -> DataFrame:
    """Count topic links by label across the episodes co-written by each ordered pair of writers.

    The output requires every pair from the self-join. Each pair is aggregated once, then emitted in both orders.
    """
    episode_writers = materialize(graph.wrote.select("episode_id", "person"))
    return (
        episode_writers.toDF("episode_id", "first")
        .join(_count_links_by_label(graph), "episode_id")
        .join(episode_writers.toDF("episode_id", "second"), "episode_id")
        .where("first < second")
        .groupBy("first", "second", "label")
        .agg(F.sum("links").alias("times"))
        .selectExpr(
            "stack(2, first, second, second, first) AS (writer1, writer2)",
            "label",
            "times",
        )
    )


def find_non_costars(graph: Graph, actor: str) -> DataFrame:
    """Return characters that never share an episode with any character played by `actor`."""
    characters, appearances = _materialize_cast_tables(graph)
    roles = characters.where(col("actor") == actor)
    actor_episodes = (
        appearances.join(roles, "character_name", "left_semi")
        .select("episode_id")
        .distinct()
    )
    costars = (
        lookup(appearances, actor_episodes, "episode_id", "left_semi")
        .select("character_name")
        .distinct()
    )
    return characters.join(costars, "character_name", "left_anti")


def costar_coverage(graph: Graph, crowd: int = HOT_KEY_THRESHOLD) -> DataFrame:
    """Count the characters that each actor has and has not shared an episode with."""
    characters, appearances = _materialize_cast_tables(graph)
    roles = characters.where(col("actor").isNotNull())
    actor_episodes = materialize(
        appearances.join(roles, "character_name")
        .select("actor", "episode_id")
        .distinct()
    )
    costar_counts = compute_union_sizes(
        actor_episodes.toDF("chooser", "id"), appearances.toDF("element", "id"), crowd
    )
    return (
        roles.groupBy("actor")
        .agg(count("*").alias("roles"))
        .join(
            actor_episodes.groupBy("actor").agg(count("*").alias("episode_count")),
            "actor",
        )
        .join(costar_counts.toDF("actor", "met"), "actor")
        .withColumn("never_met", characters.count() - col("met"))
    )


def _materialize_cast_tables(graph: Graph) -> list[DataFrame]:
    return materialize_all(
        graph.characters, graph.appearances.select("character_name", "episode_id")
    )


def _count_links_by_label(graph: Graph) -> DataFrame:
    labelled_links = lookup(graph.topic_links, graph.topics, "topic_id")
    return labelled_links.groupBy("episode_id", "label").agg(count("*").alias("links"))
