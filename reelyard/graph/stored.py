"""Table definitions and readers for a graph stored in the warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.operators.joins import union_all
from reelyard.sources.warehouse import Table, Warehouse

EPISODES = Table("episodes", key=("episode_id",))
SEASONS = Table("seasons", key=("season",))
CHARACTERS = Table("characters", key=("character_name",))
TOPICS = Table("topics", key=("topic_id",))
USERS = Table("users", key=("delivery", "row_no"))
REFERENCES = Table("references", key=("reference_id",))
PEOPLE = Table("people", key=("person",))

IN_SEASON = Table("in_season", key=("episode_id",))
NEXT_EPISODE = Table("next_episode", key=("episode_id",))
NEXT_SEASON = Table("next_season", key=("season",))
APPEARANCES = Table("appearances", key=("character_name", "episode_id"))
TOPIC_LINKS = Table("topic_links", key=("episode_id", "topic_id", "score"))
LIKES_EPISODE = Table("likes_episode", key=("delivery", "row_no"))
HAS_INTEREST = Table("has_interest", key=("delivery", "row_no"))
FRIENDSHIPS = Table("friendships", key=("user_id", "friend_id"))
HAPPENED_IN = Table("happened_in", key=("reference_id", "episode_id"))
MENTIONS = Table("mentions", key=("reference_id", "episode_id"))
REFERENCE_LINKS = Table("reference_links", key=("episode_id", "other_id"))
DIRECTED = Table("directed", key=("person", "episode_id"))
WROTE = Table("wrote", key=("person", "episode_id"))

QUARANTINE = Table("quarantine", key=("source_table", "row_no", "record"))

NODE_TABLES = {
    "Episode": EPISODES,
    "Season": SEASONS,
    "Character": CHARACTERS,
    "Topic": TOPICS,
    "User": USERS,
    "Reference": REFERENCES,
    "Person": PEOPLE,
}
EDGE_TABLES = {
    "IN_SEASON": IN_SEASON,
    "NEXT_EPISODE": NEXT_EPISODE,
    "TO": NEXT_SEASON,
    "APPEARED_IN_EPISODE": APPEARANCES,
    "TOPIC": TOPIC_LINKS,
    "LIKES_EPISODE": LIKES_EPISODE,
    "HAS_INTEREST": HAS_INTEREST,
    "FRIEND_OF": FRIENDSHIPS,
    "HAPPENED_IN": HAPPENED_IN,
    "REFERENCES": MENTIONS,
    "REFERENCES_EPISODE": REFERENCE_LINKS,
    "DIRECTED_EPISODE": DIRECTED,
    "WROTE_EPISODE": WROTE,
}

# Exclude stub rows and all but each user's first record from analyses.
_VISIBLE_ROW_FILTERS = {
    EPISODES.name: "NOT is_stub",
    TOPICS.name: "NOT is_stub",
    USERS.name: "is_profile",
}


class StoredGraph:
    """A `Graph` backed by the tables written by the load jobs, so analyses don't have to repeat the data cleaning."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        df = self._warehouse.read(table).where(_VISIBLE_ROW_FILTERS.get(table, "true"))
        return df.drop("is_stub", "is_profile", "delivery")

    @staticmethod
    def is_in(warehouse: Warehouse) -> bool:
        return any(table in warehouse for table in NODE_TABLES.values())


def snapshot_graph_tables(warehouse: Warehouse) -> dict[tuple[str, str], DataFrame]:
    """Return a snapshot of the node and edge tables, keyed by (kind, label). Later commits don't affect it."""
    return {
        (kind, label): warehouse.read(table)
        for kind, tables in (("node", NODE_TABLES), ("edge", EDGE_TABLES))
        for label, table in tables.items()
        if table in warehouse
    }


def count_graph_rows(
    current_snapshot: Mapping[tuple[str, str], DataFrame],
    previous_snapshot: Mapping[tuple[str, str], DataFrame],
) -> DataFrame:
    """Return the `row_count` per node label and edge type, and the net rows `added` since the previous snapshot."""
    spark = next(iter(current_snapshot.values())).sparkSession
    zero_rows_sql = ", ".join(
        f"('{kind}', '{label}', 0, 0)" for kind, label in current_snapshot
    )
    count_dfs = [
        df.selectExpr(
            f"'{kind}' AS kind",
            f"'{label}' AS name",
            f"{count_weight} AS stored",
            f"{delta_weight} AS change",
        )
        for snapshot, count_weight, delta_weight in (
            (current_snapshot, 1, 1),
            (previous_snapshot, 0, -1),
        )
        for (kind, label), df in snapshot.items()
    ]
    return (
        union_all(
            [
                spark.sql(
                    f"VALUES {zero_rows_sql} AS zeros(kind, name, stored, change)"
                ),
                *count_dfs,
            ]
        )
        .groupBy("kind", "name")
        .agg(F.sum("stored").alias("row_count"), F.sum("change").alias("added"))
    )
