"""Graph data model, with one DataFrame per node label and edge type, and its mapping from source records.

Strings are used as is, without trimming, case folding or normalisation. Duplicate nodes take all properties from
their first record, including nulls. Edges are deduplicated and kept only if both endpoints exist.
"""

from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    max_by,
    min_by,
    sha2,
    split,
    unhex,
)

from reelyard.functions.numbers import to_float, to_int, with_non_null_keys
from reelyard.operators.joins import lookup
from reelyard.sources.folders import TableSource
from reelyard.sources.schemas import RECORD_COLUMNS

USER_NUMERIC_COLUMNS = ("user_id", "age", "personagem_fav", "ep_fav", "topico_fav")


class Graph(Protocol):
    """Read interface for graph analyses, backed by either source records or stored warehouse tables."""

    episodes: (
        DataFrame  # episode_id, title, viewers, date_aired, ts, number, season, ranking
    )
    topics: DataFrame  # topic_id, label
    characters: DataFrame  # character_name, actor
    references: DataFrame  # reference_id, reference_text
    users: DataFrame  # user_id and the profile columns
    appearances: DataFrame  # character_name, episode_id
    topic_links: DataFrame  # episode_id, topic_id, score
    directed: DataFrame  # person, episode_id
    wrote: DataFrame  # person, episode_id
    happened_in: DataFrame  # reference_id, episode_id
    mentions: DataFrame  # reference_id, episode_id
    reference_links: DataFrame  # episode_id, other_id
    friendships: DataFrame  # user_id, friend_id


class RecordGraph:
    """Graph derived from source records. Each DataFrame is built lazily on first access.

    Edges may also reference the previously loaded `earlier_episodes` (episode_id) and `earlier_users` (user_id).
    """

    def __init__(
        self,
        records: TableSource,
        earlier_episodes: DataFrame | None = None,
        earlier_users: DataFrame | None = None,
    ):
        self.records = records
        self._earlier_episodes = earlier_episodes
        self._earlier_users = earlier_users

    @cached_property
    def episodes(self) -> DataFrame:
        return _get_first_records(
            self._episode_records,
            "episode_id",
            title=col("title"),
            viewers=to_float("viewers"),
            date_aired=col("date_aired"),
            ts=to_int("air_timestamp"),
            number=to_int("number_in_season"),
            season=to_int("season"),
            ranking=to_int("rating"),
        )

    @cached_property
    def episode_ids(self) -> DataFrame:
        """Episode ids that are valid edge endpoints."""
        return _union_distinct(
            self._episode_records.select("episode_id"), self._earlier_episodes
        )

    @cached_property
    def topics(self) -> DataFrame:
        records = with_non_null_keys(
            self.records["topic_rows"], topic_id=to_int("topic_id")
        )
        return _get_first_records(records, "topic_id", label=col("topic")).drop(
            "source_rows"
        )

    @cached_property
    def topic_links(self) -> DataFrame:
        """Episode-to-topic edges, with a separate edge for each distinct score."""
        keys = {
            "episode_id": to_int("episode_id"),
            "topic_id": to_int("topic_id"),
            "score": to_float("score"),
        }
        links = (
            with_non_null_keys(self.records["topic_rows"], **keys)
            .groupBy(*keys)
            .agg(count("*").alias("source_rows"))
        )
        return self._at_known_episodes(links)

    @cached_property
    def appearances(self) -> DataFrame:
        """Deduplicated appearances, each with the `row_no` and `actor` of its first record."""
        return self._at_known_episodes(
            deduplicate_cast_records(self.records["character_rows"])
        )

    @cached_property
    def characters(self) -> DataFrame:
        return build_characters(self.appearances).select("character_name", "actor")

    @cached_property
    def directed(self) -> DataFrame:
        return self._credits(col("director"))

    @cached_property
    def wrote(self) -> DataFrame:
        return self._credits(explode(split("writers", ",")))

    @cached_property
    def references(self) -> DataFrame:
        texts = (
            self.records["reference_rows"]
            .select("reference_text")
            .where("reference_text IS NOT NULL")
            .distinct()
        )
        return texts.select(_hash_reference_text(), "reference_text")

    @cached_property
    def happened_in(self) -> DataFrame:
        return self._reference_edges("referenced_episode_id")

    @cached_property
    def mentions(self) -> DataFrame:
        return self._reference_edges("referencing_episode_id")

    @cached_property
    def reference_links(self) -> DataFrame:
        return (
            build_reference_edges(self.mentions, self.happened_in)
            .select("episode_id", "other_id")
            .distinct()
        )

    @cached_property
    def user_records(self) -> DataFrame:
        """All user records with numeric columns parsed, including those with duplicate or invalid ids."""
        return self.records["user_rows"].withColumns(
            {name: to_int(name) for name in USER_NUMERIC_COLUMNS}
        )

    @cached_property
    def users(self) -> DataFrame:
        columns = (name for name in RECORD_COLUMNS["user_rows"] if name != "user_id")
        profile_exprs = {
            name: to_int(name) if name in USER_NUMERIC_COLUMNS else col(name)
            for name in columns
        }
        return _get_first_records(
            self._keyed_user_records, "user_id", **profile_exprs
        ).drop("source_rows")

    @cached_property
    def user_ids(self) -> DataFrame:
        """User ids that are valid edge endpoints."""
        return _union_distinct(
            self._keyed_user_records.select("user_id"), self._earlier_users
        )

    @cached_property
    def friendships(self) -> DataFrame:
        return extract_friendships(self.records["friendship_rows"], self.user_ids)

    @cached_property
    def _episode_records(self) -> DataFrame:
        return with_non_null_keys(
            self.records["episode_rows"], episode_id=to_int("number_overall")
        )

    @cached_property
    def _keyed_user_records(self) -> DataFrame:
        return with_non_null_keys(self.records["user_rows"], user_id=to_int("user_id"))

    def _at_known_episodes(self, edges: DataFrame) -> DataFrame:
        return lookup(edges, self.episode_ids, "episode_id", "left_semi").select(
            *edges.columns
        )

    def _credits(self, person: Column) -> DataFrame:
        """Extract distinct credits from all of an episode's records, not just the first."""
        return (
            self._episode_records.select(person.alias("person"), "episode_id")
            .dropna()
            .distinct()
        )

    def _reference_edges(self, episode_column: str) -> DataFrame:
        keys = {
            "reference_id": _hash_reference_text(),
            "episode_id": to_int(episode_column),
        }
        return self._at_known_episodes(
            with_non_null_keys(self.records["reference_rows"], **keys)
            .select(*keys)
            .distinct()
        )


def extract_friendships(friendship_rows: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Return distinct directed edges with both endpoints in `user_ids` (user_id), each with its first row number."""
    keys = {"user_id": to_int("id1"), "friend_id": to_int("id2")}
    edges = (
        with_non_null_keys(friendship_rows, **keys)
        .groupBy(*keys)
        .agg(F.min("row_no").alias("first_row_no"))
    )
    valid_src_edges = lookup(edges, user_ids, "user_id", "left_semi")
    return lookup(
        valid_src_edges, user_ids.toDF("friend_id"), "friend_id", "left_semi"
    ).select(*edges.columns)


def deduplicate_cast_records(character_rows: DataFrame) -> DataFrame:
    """Keep the first record (row_no, actor) per character name and episode id. Supports batch and streaming input."""
    return (
        with_non_null_keys(
            character_rows.where("character_name IS NOT NULL"),
            episode_id=to_int("episode_id"),
        )
        .groupBy("character_name", "episode_id")
        .agg(F.min("row_no").alias("row_no"), min_by("actor", "row_no").alias("actor"))
    )


def build_characters(appearances: DataFrame) -> DataFrame:
    """Return one row per character with the actor from its latest appearance by `row_no`, even if null."""
    return appearances.groupBy("character_name").agg(
        max_by("actor", "row_no").alias("actor"),
        F.max("row_no").alias("actor_row_no"),
        count("*").alias("appearances"),
    )


def build_reference_edges(mentions: DataFrame, happened_in: DataFrame) -> DataFrame:
    """Return one row per reference, referencing episode (`episode_id`) and referenced episode (`other_id`)."""
    return lookup(
        mentions,
        happened_in.withColumnRenamed("episode_id", "other_id"),
        "reference_id",
    )


def _hash_reference_text() -> Column:
    """Hash the reference text into a SHA-256 surrogate key, so that edges don't store potentially long strings."""
    return unhex(sha2("reference_text", 256)).alias("reference_id")


def _get_first_records(df: DataFrame, key: str, **properties: Column) -> DataFrame:
    """Return the first record per key, with one aggregate per property so Spark can prune unused columns and casts."""
    first_values = (
        min_by(expr, "row_no").alias(name) for name, expr in properties.items()
    )
    return df.groupBy(key).agg(*first_values, count("*").alias("source_rows"))


def _union_distinct(ids: DataFrame, existing_ids: DataFrame | None) -> DataFrame:
    return (ids if existing_ids is None else ids.unionByName(existing_ids)).distinct()
