"""Source file profiling and detection of records that cannot be loaded.

Both sides of every join here grow with the input batch, and Spark severely underestimates their sizes because the files
are compressed. The joins therefore use explicit strategy hints, so neither records nor ids are ever broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    length,
    lit,
    min_by,
    struct,
    to_json,
    when,
)

from reelyard.functions.numbers import is_number, to_float, to_int
from reelyard.graph.model import RecordGraph
from reelyard.operators.joins import flagged, lookup, union_all
from reelyard.operators.lineage import materialize_all
from reelyard.operators.ranking import top_k
from reelyard.sources.folders import CsvFolder, TableSource
from reelyard.sources.schemas import RECORD_COLUMNS

MALFORMED = "malformed"
BAD_KEY = "bad_key"
DANGLING = "dangling"
FIRST = "first"
COPY = "copy"
CONFLICT = "conflict"

# Sentinel for malformed records with a null `row_no`.
UNKNOWN_ROW_NO = -1

TEXT = "text"
NUMBER = "number"
FRACTION = "fraction"
EPISODE = "episode"
USER = "user"

# Required columns per table and their expected types: text, a number, or a foreign key to an episode or user.
REQUIRED_COLUMNS = {
    "episode_rows": {"number_overall": NUMBER},
    "character_rows": {"character_name": TEXT, "episode_id": EPISODE},
    "topic_rows": {"topic_id": NUMBER, "episode_id": EPISODE, "score": FRACTION},
    "reference_rows": {
        "reference_text": TEXT,
        "referenced_episode_id": EPISODE,
        "referencing_episode_id": EPISODE,
    },
    "user_rows": {"user_id": NUMBER},
    "friendship_rows": {"id1": USER, "id2": USER},
}


def find_unusable_records(source: TableSource, table: str) -> DataFrame:
    """Return records that are malformed or missing a required value, as (source_table, row_no, reason, record)."""
    return _build_error_records(
        source,
        table,
        source[table]
        .where(_is_missing_required_value(table))
        .withColumn("reason", lit(BAD_KEY)),
    )


def find_invalid_records(graph: RecordGraph) -> DataFrame:
    """Return unusable records from all source files, plus records that reference a nonexistent episode or user."""
    return union_all(
        _build_error_records(graph.records, table, df.where("reason IS NOT NULL"))
        for table, df in _validate_tables(graph).items()
    )


def classify_records(graph: RecordGraph) -> DataFrame:
    """Classify every source record, returning (source_table, row_no, outcome, record, raw).

    The outcome of an invalid record is its failure reason. Valid records are keyed by their required columns: the
    earliest per key is 'first', and later ones are 'copy' if all other columns match it, or 'conflict' otherwise.
    `record` is an array of the record's values, and `raw` is only populated for malformed records.
    """
    validated_tables, outcome_dfs = _validate_tables(graph), []
    keyed_dfs = materialize_all(
        *(
            df.withColumn("key", _build_record_key(table))
            for table, df in validated_tables.items()
        )
    )
    for table, keyed_df in zip(validated_tables, keyed_dfs):
        non_key_values = array(
            *(
                name
                for name in RECORD_COLUMNS[table]
                if name not in REQUIRED_COLUMNS[table]
            )
        ).cast("array<string>")
        valid_df = keyed_df.where("reason IS NULL").withColumn("rest", non_key_values)
        first_records = valid_df.groupBy("key").agg(
            F.min("row_no").alias("first"), min_by("rest", "row_no").alias("original")
        )
        outcome = when(col("row_no") == col("first"), FIRST).when(
            col("rest") == col("original"), COPY
        )
        classified_dfs = [
            lookup(valid_df, first_records.hint("merge"), "key").withColumn(
                "reason", outcome.otherwise(CONFLICT)
            ),
            keyed_df.where("reason IS NOT NULL"),
        ]
        output_columns = lit(table), "row_no", "reason", array(*RECORD_COLUMNS[table])
        outcome_dfs += [
            df.select(*output_columns, lit(None).cast("string"))
            for df in classified_dfs
        ]
        outcome_dfs += [
            df.select(*output_columns, "raw")
            for df in _get_malformed_records(graph.records, table)
        ]
    return union_all(
        df.toDF("source_table", "row_no", "outcome", "record", "raw")
        for df in outcome_dfs
    )


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Aggregate `classify_records` output into a count, total text length and first record per table and outcome."""
    return outcomes.groupBy("source_table", "outcome").agg(
        count("*").alias("record_count"),
        F.sum(length(array_join("record", ""))).alias("text_length"),
        F.min("row_no").alias("first_row_no"),
        min_by("record", "row_no").alias("first_record"),
    )


def preview_records(source: TableSource, num_rows: int = 1) -> DataFrame:
    """Return the first `num_rows` records of each source file as JSON."""
    return union_all(
        top_k(source[table], ["row_no"], num_rows).select(
            lit(table).alias("source_table"), "row_no", _record_to_json(table)
        )
        for table in RECORD_COLUMNS
    )


def profile_columns(source: TableSource) -> DataFrame:
    """Compute counts, maximum length and first value for every source column, scanning each file once.

    Rows are pre-aggregated by value, so the string checks run once per distinct value.
    """
    unpivoted_dfs = [
        source[table]
        .unpivot("row_no", list(columns), "column_name", "text")
        .withColumn("source_table", lit(table))
        for table, columns in RECORD_COLUMNS.items()
    ]
    value_counts = (
        union_all(unpivoted_dfs)
        .groupBy("source_table", "column_name", "text")
        .agg(count("*").alias("times"), F.min("row_no").alias("first_row_no"))
    )
    # Add zero-count rows so that the columns of an empty file still appear in the output.
    all_columns = ", ".join(
        f"('{table}', '{name}', 0L)"
        for table, names in RECORD_COLUMNS.items()
        for name in names
    )
    zero_counts = value_counts.sparkSession.sql(
        f"VALUES {all_columns} AS zeros(source_table, column_name, times)"
    )
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("source_table", "column_name")
        .agg(
            F.sum("times").alias("row_count"),
            F.sum(when(col("text").isNull(), col("times")).otherwise(0)).alias(
                "null_count"
            ),
            count("text").alias("distinct_count"),
            F.sum(when(is_number("text"), col("times")).otherwise(0)).alias(
                "numeric_count"
            ),
            F.max(length("text")).alias("max_length"),
            min_by("text", "first_row_no").alias("first_text"),
        )
    )


def _validate_tables(graph: RecordGraph) -> dict[str, DataFrame]:
    """Return each source table with a failure `reason` column, which is null for valid records."""
    ids_by_type = dict(
        zip((EPISODE, USER), materialize_all(graph.episode_ids, graph.user_ids))
    )

    def validate_table(table: str) -> DataFrame:
        df = graph.records[table]
        reason = when(_is_missing_required_value(table), BAD_KEY)
        for column, value_type in REQUIRED_COLUMNS[table].items():
            if value_type in ids_by_type:
                ids = ids_by_type[value_type].toDF("_id").hint("shuffle_hash")
                df = flagged(
                    df.withColumn("_id", to_int(column)), ids, f"known_{column}"
                )
                reason = reason.when(~col(f"known_{column}"), DANGLING)
        return df.select("row_no", *RECORD_COLUMNS[table], reason.alias("reason"))

    return {table: validate_table(table) for table in REQUIRED_COLUMNS}


def _build_record_key(table: str) -> Column:
    def parse_column(column: str, value_type: str) -> Column:
        return (
            col(column)
            if value_type == TEXT
            else to_float(column) if value_type == FRACTION else to_int(column)
        )

    return struct(
        *(
            parse_column(column, value_type).alias(column)
            for column, value_type in REQUIRED_COLUMNS[table].items()
        )
    )


def _get_malformed_records(source: TableSource, table: str) -> list[DataFrame]:
    malformed_df = source.malformed(table) if isinstance(source, CsvFolder) else None
    return (
        []
        if malformed_df is None
        else [
            malformed_df.fillna({"row_no": UNKNOWN_ROW_NO}).withColumn(
                "reason", lit(MALFORMED)
            )
        ]
    )


def _is_missing_required_value(table: str) -> Column:
    all_present = lit(True)
    for column, value_type in REQUIRED_COLUMNS[table].items():
        all_present &= (
            col(column).isNotNull()
            if value_type == TEXT
            else is_number(column).eqNullSafe(True)
        )
    return ~all_present


def _record_to_json(table: str) -> Column:
    return to_json(struct(*RECORD_COLUMNS[table]), {"ignoreNullFields": "false"}).alias(
        "record"
    )


def _build_error_records(
    source: TableSource, table: str, invalid_df: DataFrame
) -> DataFrame:
    """Union `invalid_df`, which must have a `reason` column, with the table's malformed records."""
    error_dfs = [invalid_df.select("row_no", "reason", _record_to_json(table))]
    error_dfs += [
        df.selectExpr("row_no", "reason", "raw AS record")
        for df in _get_malformed_records(source, table)
    ]
    return union_all(error_dfs).select(lit(table).alias("source_table"), "*")
