"""Streaming jobs that consume Parquet files arriving in ``<inbox_dir>/<table>/``.

Static tables are read from the input folder. Each job processes all available data and returns the stored result.
Rerun it to resume where it stopped, or pass a trigger interval as `every` to keep it running.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelyard.plans.folders import open_inbox, open_output, open_tables
from reelyard.plans.purchases import DEFAULT_RUN_DAY
from reelyard.streaming import graph, orders, requests


def stream_purchases(
    spark: SparkSession,
    input_dir: str,
    inbox_dir: str,
    output_dir: str,
    run_day: date = DEFAULT_RUN_DAY,
    every: str | None = None,
) -> DataFrame:
    """Book purchase requests as they arrive, maintaining stock and first-purchase state across micro-batches."""
    stream = open_inbox(spark, inbox_dir)["purchase_requests"]
    tables = open_tables(spark, input_dir)
    return requests.book_purchases(
        stream, tables, open_output(spark, output_dir), run_day, every=every
    )


def stream_hourly_demand(
    spark: SparkSession,
    input_dir: str,
    inbox_dir: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update hourly demand per category, handling retried and late-arriving requests."""
    stream = open_inbox(spark, inbox_dir)["purchase_requests"]
    tables = open_tables(spark, input_dir)
    return requests.track_hourly_demand(
        stream, tables, open_output(spark, output_dir), every
    )


def stream_stock_alerts(
    spark: SparkSession,
    input_dir: str,
    inbox_dir: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Emit an alert when incoming demand first leaves a product low on stock, and when it first exceeds the stock."""
    stream = open_inbox(spark, inbox_dir)["purchase_requests"]
    tables = open_tables(spark, input_dir)
    return requests.raise_stock_alerts(
        stream, tables, open_output(spark, output_dir), every
    )


def stream_monthly_sales(
    spark: SparkSession, inbox_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Incrementally update monthly product sales for the best-seller list, including late-arriving order lines."""
    stream = open_inbox(spark, inbox_dir)["store_orderlines"]
    return orders.track_monthly_sales(stream, open_output(spark, output_dir), every)


def stream_order_completion(
    spark: SparkSession, inbox_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Match the order stream to the order line stream and report which orders are still incomplete."""
    inbox = open_inbox(spark, inbox_dir)
    warehouse = open_output(spark, output_dir)
    return orders.track_order_completion(
        inbox["store_orders"], inbox["store_orderlines"], warehouse, every
    )


def stream_character_upserts(
    spark: SparkSession,
    input_dir: str,
    inbox_dir: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Upsert characters, their actors and their appearances from cast records that may arrive out of order."""
    stream = open_inbox(spark, inbox_dir)["character_rows"]
    tables = open_tables(spark, input_dir)
    return graph.track_characters(stream, tables, open_output(spark, output_dir), every)


def stream_friends_of_friends(
    spark: SparkSession,
    input_dir: str,
    inbox_dir: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update two-hop connections between users as new friendships arrive."""
    stream = open_inbox(spark, inbox_dir)["friendship_rows"]
    tables = open_tables(spark, input_dir)
    return graph.track_friends_of_friends(
        stream, tables, open_output(spark, output_dir), every
    )
