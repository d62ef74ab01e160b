"""Streaming jobs for cast and friendship records, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from reelyard.graph.model import (
    RecordGraph,
    build_characters,
    deduplicate_cast_records,
    extract_friendships,
)
from reelyard.operators.joins import broadcast_if_small, flagged, union_all
from reelyard.operators.lineage import materialize_with_count, materialize
from reelyard.sources.folders import TableSource
from reelyard.sources.warehouse import Table, Warehouse
from reelyard.streaming.runner import add_to_stored_totals, run_stream

LIVE_CHARACTERS = Table("live_characters", key=("character_name",))
LIVE_APPEARANCES = Table("live_appearances", key=("character_name", "episode_id"))
LIVE_FRIENDSHIPS = Table("live_friendships", key=("user_id", "friend_id"))
TWO_STEP_TRAILS = Table("two_step_trails", key=("user_id", "reached_id"))


def track_characters(
    character_stream: DataFrame,
    tables: TableSource,
    warehouse: Warehouse,
    every: str | None = None,
) -> DataFrame:
    """Upsert characters and appearances. `row_no` determines the actor, so a late record can revert an actor change."""
    episode_ids = materialize(RecordGraph(tables).episode_ids)

    def compute_changes(batch: DataFrame) -> dict:
        updates = appearances = materialize(
            batch.join(episode_ids, "episode_id", "left_semi")
        )
        if LIVE_APPEARANCES in warehouse:
            stored_appearances = warehouse.read(
                LIVE_APPEARANCES, keys_of=updates.select("character_name")
            )
            appearances = updates.unionByName(
                stored_appearances.join(
                    updates, list(LIVE_APPEARANCES.key), "left_anti"
                )
            )
        return {
            "upsert": {
                LIVE_APPEARANCES: updates,
                LIVE_CHARACTERS: build_characters(appearances),
            }
        }

    run_stream(
        deduplicate_cast_records(character_stream),
        warehouse,
        LIVE_CHARACTERS.name,
        compute_changes,
        "update",
        every,
    )
    return warehouse.read(LIVE_CHARACTERS)


def track_friends_of_friends(
    friendship_stream: DataFrame,
    tables: TableSource,
    warehouse: Warehouse,
    every: str | None = None,
) -> DataFrame:
    """Maintain counts of two-hop trails between users. Each batch adds only the trails that use a new edge."""
    user_ids = materialize(RecordGraph(tables).user_ids)

    def compute_changes(batch: DataFrame) -> dict:
        new_edges, new_count = materialize_with_count(
            extract_friendships(batch, user_ids).select(*LIVE_FRIENDSHIPS.key)
        )
        hop_pairs = [(new_edges, new_edges)]
        if LIVE_FRIENDSHIPS in warehouse:
            stored_edges = materialize(
                _find_adjacent_friendships(
                    warehouse.read(LIVE_FRIENDSHIPS), new_edges, new_count
                )
            )
            new_edges = materialize(
                new_edges.join(stored_edges, new_edges.columns, "left_anti")
            )
            hop_pairs = [
                (new_edges, stored_edges.unionByName(new_edges)),
                (stored_edges, new_edges),
            ]
        increments = (
            union_all(
                first_hop.toDF("user_id", "via").join(
                    second_hop.toDF("via", "reached_id"), "via"
                )
                for first_hop, second_hop in hop_pairs
            )
            .where("user_id != via OR via != reached_id")
            .groupBy("user_id", "reached_id")
            .agg(count("*").alias("trails"))
        )
        return {
            "append": {LIVE_FRIENDSHIPS: new_edges},
            "upsert": {
                TWO_STEP_TRAILS: add_to_stored_totals(
                    warehouse, TWO_STEP_TRAILS, increments
                )
            },
        }

    run_stream(
        friendship_stream, warehouse, TWO_STEP_TRAILS.name, compute_changes, every=every
    )
    return warehouse.read(TWO_STEP_TRAILS)


def _find_adjacent_friendships(
    stored_edges: DataFrame, batch_edges: DataFrame, batch_size: int
) -> DataFrame:
    """Find the stored edges that duplicate, precede or follow an edge in the batch, using a single scan."""
    join_keys_by_flag = {
        "repeats": batch_edges,
        "leads_in": batch_edges.selectExpr("user_id AS friend_id").distinct(),
        "leads_on": batch_edges.selectExpr("friend_id AS user_id").distinct(),
    }
    for flag, join_keys in join_keys_by_flag.items():
        stored_edges = flagged(
            stored_edges, broadcast_if_small(join_keys, batch_size), flag
        )
    return stored_edges.where(" OR ".join(join_keys_by_flag)).select(
        *batch_edges.columns
    )
