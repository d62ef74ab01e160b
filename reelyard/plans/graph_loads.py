"""Jobs that inspect the graph's source files and load them into a stored graph.

The two full graph loads and the dry run read CSV files. The other jobs accept either CSV or Parquet.

Each load is idempotent, commits all its tables atomically and quarantines invalid records. Records in a different
folder, or modified files in the same folder, are treated as a new delivery unless `delivery` names an earlier one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from reelyard.graph import friends, loading, quality, references, stored
from reelyard.graph.loading import GraphLoad
from reelyard.graph.model import RecordGraph
from reelyard.graph.stored import StoredGraph
from reelyard.operators.joins import flagged
from reelyard.operators.lineage import materialize
from reelyard.plans.folders import open_csv, open_output, open_records
from reelyard.sources.folders import get_delivery_name
from reelyard.sources.schemas import RECORD_COLUMNS
from reelyard.sources.warehouse import Table, Warehouse

DELIVERY_FAULTS = Table("delivery_faults")


def load_viewer_graph(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    separator: str = ",",
    delivery: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Rebuild the episode and viewer graph from its five CSV files and return node and edge counts.

    Set `line_breaks` to False if there are no multiline values, so Spark can split each file across tasks.
    """
    records = open_csv(spark, input_dir, separator, line_breaks).parsed(
        *loading.VIEWER_FILES
    )
    delivery_name = delivery or get_delivery_name(spark, input_dir)
    return loading.rebuild_viewer_graph(
        records, open_output(spark, output_dir), delivery_name
    )


def load_story_graph(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    separator: str = ",",
    delivery: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Merge the four story CSV files into the stored graph and return total and added counts.

    Set `line_breaks` to False if there are no multiline values, so Spark can split each file across tasks.
    """
    records = open_csv(spark, input_dir, separator, line_breaks).parsed(
        *loading.STORY_FILES
    )
    delivery_name = delivery or get_delivery_name(spark, input_dir)
    return loading.merge_story_graph(
        records, open_output(spark, output_dir), delivery_name
    )


def inspect_csv_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    separator: str = ",",
    line_breaks: bool = True,
) -> DataFrame:
    """Dry-run the six CSV files: count new, duplicate, conflicting and invalid records, with an example of each.

    Conflicting and invalid records are written to the output folder as a report. The stored graph is not modified.
    """
    records = open_csv(spark, input_dir, separator, line_breaks).parsed(*RECORD_COLUMNS)
    outcomes = materialize(quality.classify_records(RecordGraph(records)))
    failed_records = outcomes.where(~col("outcome").isin(quality.FIRST, quality.COPY))
    open_output(spark, output_dir).commit(replace={DELIVERY_FAULTS: failed_records})
    return quality.summarize_outcomes(outcomes)


def merge_graph_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    separator: str = ",",
    delivery: str | None = None,
) -> DataFrame:
    """Run an insert-only merge of an incremental delivery of episodes and topics, and return a per-episode report."""
    records = open_records(spark, input_dir, separator)
    name = delivery or get_delivery_name(spark, input_dir)
    return loading.merge_topic_batch(records, open_output(spark, output_dir), name)


def load_episodes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    separator: str = ",",
    delivery: str | None = None,
) -> DataFrame:
    """Insert one typed row per new episode, using its first source record."""
    load, warehouse = _init_graph_load(
        spark, input_dir, output_dir, separator, delivery
    )
    load.add_episodes().commit()
    return StoredGraph(warehouse).episodes


def load_characters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    separator: str = ",",
    delivery: str | None = None,
) -> DataFrame:
    """Load characters and their appearances, taking the actor from the last record that adds an appearance."""
    load, warehouse = _init_graph_load(
        spark, input_dir, output_dir, separator, delivery
    )
    load.add_cast().commit()
    counts = (
        warehouse.read(stored.APPEARANCES)
        .groupBy("character_name")
        .agg(count("*").alias("appearances"))
    )
    return warehouse.read(stored.CHARACTERS).join(counts, "character_name")


def load_topics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    separator: str = ",",
    delivery: str | None = None,
) -> DataFrame:
    """Load topics, adding stubs for those referenced only by users, and count the user records per topic."""
    load, warehouse = _init_graph_load(
        spark, input_dir, output_dir, separator, delivery
    )
    load.add_topics().add_topic_stubs().commit()
    fan_counts = load.graph.user_records.groupBy(
        col("topico_fav").alias("topic_id")
    ).count()
    return (
        warehouse.read(stored.TOPICS)
        .join(fan_counts, "topic_id", "left")
        .selectExpr("topic_id", "label", "is_stub", "coalesce(count, 0) AS fan_rows")
    )


def load_topic_links(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    separator: str = ",",
    delivery: str | None = None,
) -> DataFrame:
    """Load scored episode-to-topic edges. Different scores for the same pair produce parallel edges."""
    load, warehouse = _init_graph_load(
        spark, input_dir, output_dir, separator, delivery
    )
    load.add_topic_links().commit()
    return StoredGraph(warehouse).topic_links


def load_users(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    separator: str = ",",
    delivery: str | None = None,
) -> DataFrame:
    """Append each viewer record as a user linked to their favourites, adding stubs for missing favourites."""
    load, warehouse = _init_graph_load(
        spark, input_dir, output_dir, separator, delivery
    )
    load.add_users().commit()
    stub_episodes = (
        warehouse.read(stored.EPISODES)
        .where("is_stub")
        .selectExpr("episode_id AS ep_fav")
    )
    stub_topics = (
        warehouse.read(stored.TOPICS)
        .where("is_stub")
        .selectExpr("topic_id AS topico_fav")
    )
    return (
        warehouse.read(stored.USERS)
        .where(col("delivery") == load.delivery)
        .transform(flagged, stub_episodes, "episode_is_stub")
        .transform(flagged, stub_topics, "topic_is_stub")
        .select(
            "row_no",
            *RECORD_COLUMNS["user_rows"],
            "is_profile",
            "episode_is_stub",
            "topic_is_stub"
        )
    )


def load_friendships(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    separator: str = ",",
    delivery: str | None = None,
) -> DataFrame:
    """Load deduplicated directed friendships between known users and flag the mutual ones."""
    load, warehouse = _init_graph_load(
        spark, input_dir, output_dir, separator, delivery
    )
    load.add_friendships().commit()
    return friends.with_mutual_flag(warehouse.read(stored.FRIENDSHIPS))


def load_references(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    separator: str = ",",
    delivery: str | None = None,
) -> DataFrame:
    """Load referenced events, linked to the episodes they occur in and the episodes that mention them."""
    load, warehouse = _init_graph_load(
        spark, input_dir, output_dir, separator, delivery
    )
    load.add_references().commit()
    return references.collect_reference_episodes(StoredGraph(warehouse))


def load_credits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    separator: str = ",",
    delivery: str | None = None,
) -> DataFrame:
    """Load each episode's director and writer credits, splitting writer lists on every comma."""
    load, warehouse = _init_graph_load(
        spark, input_dir, output_dir, separator, delivery
    )
    load.add_credits().commit()
    directors = warehouse.read(stored.DIRECTED).selectExpr(
        "episode_id", "'director' AS credit", "person"
    )
    return directors.unionByName(
        warehouse.read(stored.WROTE).withColumn("credit", lit("writer"))
    )


def rejected_source_rows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    separator: str = ",",
) -> DataFrame:
    """Quarantine and return the source records that a load would fully or partially reject, with the reason."""
    invalid = materialize(
        quality.find_invalid_records(
            RecordGraph(open_records(spark, input_dir, separator))
        )
    )
    open_output(spark, output_dir).commit(insert={stored.QUARANTINE: invalid})
    return invalid.drop("record")


def profile_source_files(
    spark: SparkSession, input_dir: str, separator: str = ","
) -> DataFrame:
    """Profile every column of the six source files before they are loaded."""
    return quality.profile_columns(open_records(spark, input_dir, separator))


def preview_source_files(
    spark: SparkSession, input_dir: str, rows: int = 1, separator: str = ","
) -> DataFrame:
    """Return the first `rows` records of each source file."""
    return quality.preview_records(open_records(spark, input_dir, separator), rows)


def _init_graph_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    separator: str,
    delivery: str | None,
) -> tuple[GraphLoad, Warehouse]:
    records = open_records(spark, input_dir, separator)
    warehouse = open_output(spark, output_dir)
    return (
        GraphLoad(records, warehouse, delivery or get_delivery_name(spark, input_dir)),
        warehouse,
    )
