"""Helpers for opening a job's input and output directories."""

from pyspark.sql import SparkSession

from reelyard.graph.model import Graph, RecordGraph
from reelyard.graph.stored import StoredGraph
from reelyard.operators.lineage import new_checkpoint_path
from reelyard.session import enable_skew_join_optimization
from reelyard.sources.folders import (
    CsvFolder,
    ParquetStreamSource,
    ParquetFolder,
    TableSource,
)
from reelyard.sources.warehouse import Warehouse


def open_tables(spark: SparkSession, input_dir: str) -> ParquetFolder:
    """Open the Parquet input tables in a directory."""
    enable_skew_join_optimization(spark)
    return ParquetFolder(spark, input_dir)


def open_csv(
    spark: SparkSession, csv_dir: str, separator: str = ",", multiline: bool = True
) -> CsvFolder:
    """Open the graph's CSV source files in a directory."""
    enable_skew_join_optimization(spark)
    return CsvFolder(spark, csv_dir, separator, multiline)


def open_records(
    spark: SparkSession, input_dir: str, separator: str = ","
) -> TableSource:
    """Open the graph's source records from CSV files if the directory has any, otherwise from Parquet tables."""
    return (
        open_csv(spark, input_dir, separator)
        if CsvFolder.is_at(spark, input_dir)
        else open_tables(spark, input_dir)
    )


def open_inbox(spark: SparkSession, inbox_dir: str) -> ParquetStreamSource:
    """Open the Parquet tables in a directory as streaming sources."""
    enable_skew_join_optimization(spark)
    return ParquetStreamSource(spark, inbox_dir)


def open_graph(spark: SparkSession, input_dir: str) -> Graph:
    """Open the graph in a directory that contains either a graph written by the load jobs or the source records."""
    tables = open_records(spark, input_dir)
    warehouse = Warehouse(spark, input_dir)
    return (
        StoredGraph(warehouse) if StoredGraph.is_in(warehouse) else RecordGraph(tables)
    )


def open_output(spark: SparkSession, output_dir: str | None) -> Warehouse:
    """Open the warehouse in `output_dir`, or a new one for a trial run if no directory is given."""
    return Warehouse(spark, output_dir or new_checkpoint_path(spark, "trial"))
