"""Streaming jobs for orders and order lines, which may arrive out of order and arbitrarily late.

Both jobs are streaming aggregations in update mode: each batch contains new totals only for the updated keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from reelyard.functions.days import truncate_to_month
from reelyard.sources.warehouse import Table, Warehouse
from reelyard.streaming.runner import run_stream

MONTHLY_SALES = Table(
    "monthly_sales", key=("month_start", "prod_id"), partition_by=("month_start",)
)
ORDER_COMPLETION = Table("order_completion", key=("orderid",))


def track_monthly_sales(
    order_lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> DataFrame:
    """Maintain each product's line count, units sold and last sale date per calendar month."""
    sales = order_lines.groupBy(
        truncate_to_month("orderdate").alias("month_start"), "prod_id"
    ).agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.max("orderdate").alias("last_sold"),
    )
    return _upsert_stream_totals(MONTHLY_SALES, sales, warehouse, every)


def track_order_completion(
    orders: DataFrame,
    order_lines: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> DataFrame:
    """Track whether the order, its lines or both have arrived for each order ID.

    The streams are unioned and aggregated rather than joined, so state is one small row per order and buffers no lines.
    """
    events = orders.select("orderid", "totalamount").unionByName(
        order_lines.select("orderid", "quantity"), allowMissingColumns=True
    )
    status = when(col("totalamount").isNull(), "no_order").when(
        col("line_count") == 0, "no_lines"
    )
    order_states = (
        events.groupBy("orderid")
        .agg(
            F.max("totalamount").alias("totalamount"),
            count("quantity").alias("line_count"),
            coalesce(F.sum("quantity"), lit(0)).alias("units"),
        )
        .select(
            "orderid",
            status.otherwise("matched").alias("status"),
            "totalamount",
            "line_count",
            "units",
        )
    )
    return _upsert_stream_totals(ORDER_COMPLETION, order_states, warehouse, every)


def _upsert_stream_totals(
    table: Table, totals: DataFrame, warehouse: Warehouse, every: str | None
) -> DataFrame:
    run_stream(
        totals,
        warehouse,
        table.name,
        lambda updates: {"upsert": {table: updates}},
        "update",
        every,
    )
    return warehouse.read(table)
