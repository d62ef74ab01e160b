"""Helpers for creating small input tables and comparing results."""

from collections import Counter
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelyard.sources.schemas import SCHEMAS

# Disable partition coalescing and automatic broadcast joins so that even small inputs are spread over many tasks.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def create_arrow_table(rows, ddl):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pyarrow.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )


def create_df(spark, rows, ddl):
    """Create a DataFrame from tuples, filling missing trailing columns with null."""
    return spark.createDataFrame(create_arrow_table(rows, ddl))


def create_edge_df(spark, edges):
    return create_df(spark, sorted(edges), "src BIGINT, dst BIGINT")


def write_table(path, name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(create_arrow_table(rows, SCHEMAS[name]), path)


def write_tables(folder, **rows):
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(f"{folder}/{name}.parquet", name, rows.get(name, []))
    return str(folder)


def connect_duckdb(folder):
    """Return a DuckDB connection with a view for each table in `folder`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def plain(value):
    """Normalize a result value to a hashable form, rounding floats to a precision Spark and DuckDB agree on."""
    if isinstance(value, float):
        return float(f"{value:.10g}") if abs(value) > 1e-12 else 0.0
    if isinstance(value, dict):
        return plain(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(plain, value))
    return value


def to_multiset(rows):
    """Return the rows of a DataFrame or iterable as a multiset for order-insensitive comparison."""
    return Counter(map(plain, rows.collect() if hasattr(rows, "collect") else rows))


def assert_matches_sql(actual_df, folder, sql):
    """The result has the columns, types and rows that the query gives."""
    expected = connect_duckdb(folder).sql(sql)
    assert actual_df.columns == list(expected.columns)
    assert [dtype for _, dtype in actual_df.dtypes] == [
        to_spark_type(str(dtype)) for dtype in expected.types
    ]
    assert to_multiset(actual_df) == to_multiset(expected.fetchall())


def to_spark_type(duckdb_type):
    if duckdb_type.endswith("[]"):
        return f"array<{to_spark_type(duckdb_type[:-2])}>"
    name = (
        duckdb_type.lower()
        .replace("varchar", "string")
        .replace("integer", "int")
        .replace('"', "")
    )
    return (
        f"struct<{name[7:-1].replace(', ', ',').replace(' ', ':')}>"
        if name.startswith("struct")
        else name
    )


def count_last_commit_rows(folder, table):
    """Count the rows written by the latest commit to a warehouse table."""
    latest_commit_dir = max(Path(folder, table).glob("commit=*"))
    return sum(
        pyarrow.parquet.read_metadata(file).num_rows
        for file in latest_commit_dir.rglob("*.parquet")
    )


def get_executed_plan(df):
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def settings(spark, values):
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
