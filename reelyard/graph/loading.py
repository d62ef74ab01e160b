"""Incremental loading of source record batches into a stored graph."""

from collections import defaultdict
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from reelyard.graph import stored, timeline
from reelyard.graph.model import RecordGraph, build_characters, build_reference_edges
from reelyard.graph.quality import find_unusable_records
from reelyard.graph.stored import StoredGraph
from reelyard.operators.concurrency import run_concurrently
from reelyard.operators.joins import flagged, union_all
from reelyard.operators.lineage import materialize, materialize_all
from reelyard.sources.folders import TableSource
from reelyard.sources.warehouse import Table, Warehouse

VIEWER_FILES = (
    "episode_rows",
    "character_rows",
    "topic_rows",
    "user_rows",
    "friendship_rows",
)
STORY_FILES = ("episode_rows", "character_rows", "topic_rows", "reference_rows")

GRAPH_BATCHES_KEY = "graph deliveries"
USER_BATCHES_KEY = "user deliveries"
HAS_STUBS_KEY = "graph has stubs"


class GraphLoad:
    """Stages selected tables from one batch and commits them together.

    Loads are idempotent: only nodes and edges that aren't already stored are added. Batch ids (`delivery`) start
    at 1 and are assigned in the order that batch names are first seen. Steps that stage different tables can run
    concurrently.
    """

    def __init__(self, records: TableSource, warehouse: Warehouse, batch_name: str):
        self._warehouse = warehouse
        self._stored = StoredGraph(warehouse)
        self.graph = RecordGraph(
            records,
            (
                self._stored.episodes.select("episode_id")
                if stored.EPISODES in warehouse
                else None
            ),
            self._stored.users.select("user_id") if stored.USERS in warehouse else None,
        )
        batch_names = list(
            dict.fromkeys(
                [*warehouse.marks.get(GRAPH_BATCHES_KEY, []), str(batch_name)]
            )
        )
        self.delivery = batch_names.index(str(batch_name)) + 1
        self._marks = {GRAPH_BATCHES_KEY: batch_names}
        self._changes: dict[str, dict[Table, DataFrame]] = defaultdict(dict)
        self._new_nodes: dict[Table, list[DataFrame]] = defaultdict(list)
        self._sources: set[str] = set()

    def add_episodes(self) -> "GraphLoad":
        self._new_nodes[stored.EPISODES].append(
            self._stamped(self._new_episodes, is_stub=False)
        )
        return self._reading("episode_rows")

    def add_seasons(self) -> "GraphLoad":
        in_season = self._all_episodes.select("episode_id", "season").dropna()
        self._changes["insert"] |= {
            stored.SEASONS: in_season.select("season").distinct(),
            stored.IN_SEASON: in_season,
        }
        return self

    def chain_episodes(self) -> "GraphLoad":
        """Rebuild all next-episode edges, since a new episode can fall between two existing ones."""
        self._changes["replace"][stored.NEXT_EPISODE] = timeline.build_successor_edges(
            self._all_episodes, "episode_id", "next_id"
        )
        return self

    def chain_seasons(self) -> "GraphLoad":
        seasons = self._all_episodes.select("season").dropna().distinct()
        self._changes["replace"][stored.NEXT_SEASON] = timeline.build_successor_edges(
            seasons, "season", "next_season"
        )
        return self

    def add_cast(self, recast: bool = True) -> "GraphLoad":
        """Stage new appearances and their characters. With `recast`, also update the actor if the character exists."""
        appearances = materialize(
            self._warehouse.unstored(stored.APPEARANCES, self.graph.appearances)
        )
        self._changes["append"][stored.APPEARANCES] = appearances.select(
            "character_name", "episode_id"
        )
        characters = build_characters(appearances).select("character_name", "actor")
        self._changes["upsert" if recast else "insert"][stored.CHARACTERS] = characters
        return self._reading("character_rows")

    def add_topics(self) -> "GraphLoad":
        self._new_nodes[stored.TOPICS].append(
            self._stamped(self._unknown(stored.TOPICS), is_stub=False)
        )
        return self._reading("topic_rows")

    def add_topic_stubs(self) -> "GraphLoad":
        return self._add_stubs(stored.TOPICS, "topico_fav")

    def add_topic_links(self) -> "GraphLoad":
        self._changes["insert"][stored.TOPIC_LINKS] = self._stamped(
            self.graph.topic_links
        )
        return self._reading("topic_rows")

    def add_credits(self) -> "GraphLoad":
        directed = self.graph.directed
        wrote = self.graph.wrote
        people = directed.unionByName(wrote).select("person").distinct()
        self._changes["insert"] |= {
            stored.PEOPLE: people,
            stored.DIRECTED: directed,
            stored.WROTE: wrote,
        }
        return self._reading("episode_rows")

    def add_references(self) -> "GraphLoad":
        mentions, happened_in = self._new_reference_edges
        self._changes["append"] |= {
            stored.MENTIONS: mentions,
            stored.HAPPENED_IN: happened_in,
        }
        self._changes["insert"][stored.REFERENCES] = self.graph.references
        return self._reading("reference_rows")

    def link_episodes(self) -> "GraphLoad":
        """Stage reference links by joining mentions to their events, even if they arrive in different batches."""
        join_inputs = map(
            self._warehouse.with_stored,
            (stored.MENTIONS, stored.HAPPENED_IN),
            self._new_reference_edges,
        )
        self._changes["insert"][stored.REFERENCE_LINKS] = (
            build_reference_edges(*join_inputs).drop("reference_id").distinct()
        )
        return self

    def add_users(self) -> "GraphLoad":
        """Stage all user records once per batch, flagging each id's first row across all batches as its profile.

        Missing favourite episodes and topics get stub nodes, which a later batch can populate.
        """
        loaded_batches = self._warehouse.marks.get(USER_BATCHES_KEY, [])
        if self.delivery in loaded_batches:
            return self
        self._marks[USER_BATCHES_KEY] = [*loaded_batches, self.delivery]
        records = self._stamped(self.graph.user_records)
        profiles = (
            records.where("user_id IS NOT NULL")
            .groupBy("user_id")
            .agg(F.min("row_no").alias("row_no"))
        )
        if stored.USERS in self._warehouse:
            profiles = profiles.join(
                self._stored.users.select("user_id"), "user_id", "left_anti"
            )

        def build_edges(favourite_column: str, target_column: str) -> DataFrame:
            with_favourite = records.where(col(favourite_column).isNotNull())
            return with_favourite.select(
                "delivery",
                "row_no",
                "user_id",
                col(favourite_column).alias(target_column),
            )

        self._changes["append"] |= {
            stored.USERS: flagged(records, profiles.select("row_no"), "is_profile"),
            stored.LIKES_EPISODE: build_edges("ep_fav", "episode_id"),
            stored.HAS_INTEREST: build_edges("topico_fav", "topic_id"),
        }
        return (
            self._add_stubs(stored.EPISODES, "ep_fav")
            .add_topic_stubs()
            ._reading("user_rows")
        )

    def add_friendships(self) -> "GraphLoad":
        self._changes["insert"][stored.FRIENDSHIPS] = self.graph.friendships
        return self._reading("friendship_rows")

    def commit(self) -> None:
        """Commit all staged changes and quarantine invalid records from the source files that were read."""
        # An upsert is only needed when a new node might replace a stub.
        mode = "upsert" if HAS_STUBS_KEY in self._warehouse.marks else "append"
        self._changes[mode] |= {
            table: union_all(dfs) for table, dfs in self._new_nodes.items()
        }
        if self._sources:
            invalid_dfs = (
                find_unusable_records(self.graph.records, source)
                for source in sorted(self._sources)
            )
            self._changes["insert"][stored.QUARANTINE] = union_all(invalid_dfs)
        self._warehouse.commit(**self._changes, marks=self._marks)

    @cached_property
    def _new_episodes(self) -> DataFrame:
        return materialize(self._unknown(stored.EPISODES))

    @cached_property
    def _all_episodes(self) -> DataFrame:
        new_episodes = self._new_episodes
        return (
            new_episodes.unionByName(self._stored.episodes)
            if stored.EPISODES in self._warehouse
            else new_episodes
        )

    @cached_property
    def _new_reference_edges(self) -> list[DataFrame]:
        return materialize_all(
            self._warehouse.unstored(stored.MENTIONS, self.graph.mentions),
            self._warehouse.unstored(stored.HAPPENED_IN, self.graph.happened_in),
        )

    def _unknown(self, table: Table) -> DataFrame:
        """Return the nodes in this batch that are not yet stored or exist only as stubs."""
        nodes = getattr(self.graph, table.name)
        if table not in self._warehouse:
            return nodes
        return nodes.join(
            getattr(self._stored, table.name), list(table.key), "left_anti"
        )

    def _add_stubs(self, table: Table, favourite_column: str) -> "GraphLoad":
        nodes = getattr(self.graph, table.name)
        referenced_keys = (
            self.graph.user_records.select(favourite_column)
            .dropna()
            .distinct()
            .toDF(*table.key)
        )
        missing_keys = self._warehouse.unstored(
            table, referenced_keys.join(nodes, list(table.key), "left_anti")
        )
        self._new_nodes[table].append(
            self._stamped(missing_keys.to(nodes.schema.toNullable()), is_stub=True)
        )
        self._marks[HAS_STUBS_KEY] = True
        return self

    def _stamped(self, df: DataFrame, **flags: bool) -> DataFrame:
        return df.withColumns(
            {
                name: lit(value)
                for name, value in {"delivery": self.delivery, **flags}.items()
            }
        )

    def _reading(self, source: str) -> "GraphLoad":
        self._sources.add(source)
        return self


def rebuild_viewer_graph(
    records: TableSource, warehouse: Warehouse, batch_name: str
) -> DataFrame:
    """Overwrite the warehouse with the graph of episodes, cast, topics and viewers, and return table row counts."""
    warehouse.start_over()
    load = GraphLoad(records, warehouse, batch_name)
    run_concurrently(
        warehouse.spark,
        lambda: load.add_episodes().add_seasons().chain_episodes(),
        lambda: load.add_topics().add_topic_links().add_users().add_friendships(),
        load.add_cast,
    )
    load.commit()
    return stored.count_graph_rows(stored.snapshot_graph_tables(warehouse), {}).drop(
        "added"
    )


def merge_story_graph(
    records: TableSource, warehouse: Warehouse, batch_name: str
) -> DataFrame:
    """Merge episodes, seasons, references, topics, cast and credits, and return total and added row counts."""
    previous_snapshot = stored.snapshot_graph_tables(warehouse)
    load = GraphLoad(records, warehouse, batch_name)
    run_concurrently(
        warehouse.spark,
        lambda: load.add_episodes().add_seasons().chain_episodes().chain_seasons(),
        lambda: load.add_topics().add_topic_links().add_credits(),
        lambda: load.add_cast(recast=False),
        lambda: load.add_references().link_episodes(),
    )
    load.commit()
    return stored.count_graph_rows(
        stored.snapshot_graph_tables(warehouse), previous_snapshot
    )


def merge_topic_batch(
    records: TableSource, warehouse: Warehouse, batch_name: str
) -> DataFrame:
    """Merge a batch of episodes and topics, and return a summary row for each stored non-stub episode.

    Each row has the batch that created the episode and its topic link counts from earlier batches and from this one.
    """
    load = GraphLoad(records, warehouse, batch_name)
    load.add_episodes().add_topics().add_topic_links().commit()
    link_counts = (
        warehouse.read(stored.TOPIC_LINKS)
        .groupBy("episode_id")
        .agg(
            count_if(col("delivery") < load.delivery).alias("links_first"),
            count_if(col("delivery") == load.delivery).alias("links_added"),
        )
    )
    return (
        warehouse.read(stored.EPISODES)
        .where("NOT is_stub")
        .selectExpr("episode_id", "delivery AS created_in", "title", "viewers")
        .join(link_counts, "episode_id", "left")
        .fillna({"links_first": 0, "links_added": 0})
    )
