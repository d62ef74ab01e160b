"""Episode and season ordering. An episode's successor is the episode with the next higher id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, max_by, min_by

from reelyard.functions.days import to_epoch_day, seconds_to_days
from reelyard.operators.ranking import (
    pair_with_following_rows,
    add_row_numbers,
    top_k_per_group,
)


def build_successor_edges(nodes: DataFrame, key: str, next_key: str) -> DataFrame:
    """Build edges from each value of a unique key to the next higher value."""
    return pair_with_following_rows(nodes.select(key), [key], [1]).select(
        key, col("next")[key].alias(next_key)
    )


def episode_waits(episodes: DataFrame) -> DataFrame:
    """Return each episode with its successor and the gap in whole days, negative if the successor aired earlier."""
    return _with_successors(episodes).select(
        "episode_id",
        "title",
        "next_id",
        "next_title",
        seconds_to_days(col("next_ts") - col("ts")).alias("days_wait"),
        (col("next_id") == col("episode_id") + 1).alias("consecutive"),
    )


def find_same_day_episodes(episodes: DataFrame) -> DataFrame:
    """Return episodes whose successor aired on the same UTC day."""
    return (
        _with_successors(episodes)
        .withColumn("epoch_day", to_epoch_day(col("ts")))
        .where(col("epoch_day") == to_epoch_day(col("next_ts")))
        .select("episode_id", "title", "next_id", "next_title", "epoch_day")
    )


def next_episodes(
    episodes: DataFrame, min_offset: int = 0, max_offset: int = 5
) -> DataFrame:
    """List each episode's successors from `min_offset` to `max_offset` inclusive. Offset 0 is the episode itself."""
    pairs = pair_with_following_rows(
        episodes.select("episode_id", "title"),
        ["episode_id"],
        range(min_offset, max_offset + 1),
    )
    return pairs.selectExpr(
        "episode_id", "hops", "next.episode_id AS next_id", "next.title AS next_title"
    )


def find_longest_gaps(
    episodes: DataFrame, offsets: Sequence[int] = (1, 5)
) -> DataFrame:
    """For each offset, find the pair of episodes that many positions apart with the longest time gap."""
    gaps = (
        pair_with_following_rows(
            episodes.select("episode_id", "ts"), ["episode_id"], offsets
        )
        .selectExpr(
            "hops",
            "episode_id AS from_id",
            "next.episode_id AS to_id",
            "next.ts - ts AS gap",
        )
        .where(col("gap").isNotNull())
    )
    longest_gaps = top_k_per_group(gaps, ["hops"], [desc("gap"), "from_id"], 1)
    return longest_gaps.select(
        "hops", "from_id", "to_id", seconds_to_days(col("gap")).alias("days")
    )


def build_season_sequence(episodes: DataFrame) -> DataFrame:
    """Return each season with its episode count, first and last episode, and the next season, if any."""
    seasons = pair_with_following_rows(
        _aggregate_seasons(episodes), ["season"], [1], keep_last=True
    )
    return seasons.selectExpr(
        "season",
        "episode_count",
        "first_episode_id",
        "last_episode_id",
        "next.season AS next_season",
    )


def rank_season_gaps(episodes: DataFrame) -> DataFrame:
    """Rank the gaps between the last episode of each season and the first of the next, longest first."""
    season_gaps = (
        pair_with_following_rows(_aggregate_seasons(episodes), ["season"], [1])
        .selectExpr(
            "season",
            "next.season AS next_season",
            "last_episode_id",
            "next.first_episode_id",
            "next.first_ts - last_ts AS gap",
        )
        .where(col("gap").isNotNull())
    )
    return add_row_numbers(season_gaps, [desc("gap"), "season"], "wait_rank").select(
        *season_gaps.drop("gap").columns,
        seconds_to_days(col("gap")).alias("days"),
        "wait_rank"
    )


def _with_successors(episodes: DataFrame) -> DataFrame:
    return pair_with_following_rows(
        episodes.select("episode_id", "title", "ts"), ["episode_id"], [1]
    ).selectExpr(
        "episode_id",
        "title",
        "ts",
        "next.episode_id AS next_id",
        "next.title AS next_title",
        "next.ts AS next_ts",
    )


def _aggregate_seasons(episodes: DataFrame) -> DataFrame:
    return (
        episodes.where(col("season").isNotNull())
        .groupBy("season")
        .agg(
            count("*").alias("episode_count"),
            F.min("episode_id").alias("first_episode_id"),
            F.max("episode_id").alias("last_episode_id"),
            min_by("ts", "episode_id").alias("first_ts"),
            max_by("ts", "episode_id").alias("last_ts"),
        )
    )
