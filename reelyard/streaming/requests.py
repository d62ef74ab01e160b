"""Streaming jobs for purchase requests. No watermark is set: retries can arrive at any time and late data is kept."""

from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, expr, hour, lit, when

from reelyard.functions.money import total_list_value
from reelyard.operators.lineage import materialize, materialize_all
from reelyard.operators.ranking import running_totals
from reelyard.sources.folders import TableSource
from reelyard.sources.warehouse import Table, Warehouse
from reelyard.store.admission import deduct_stock
from reelyard.store.booking import Offers, book
from reelyard.store.cohorts import DiscountPolicy
from reelyard.store.ledger import REQUEST_OUTCOMES, Ledger
from reelyard.store.replenishment import is_low_stock, units_ever_stocked
from reelyard.store.validation import VALID, validate_requests, explode_request_lines
from reelyard.streaming.runner import add_to_stored_totals, run_stream

HOURLY_DEMAND = Table(
    "hourly_demand",
    key=("request_date", "request_hour", "category"),
    partition_by=("request_date",),
)
STOCK_ALERTS = Table("stock_alerts", key=("prod_id", "alert"))
STOCK_UNDER_DEMAND = Table("stock_under_demand", key=("prod_id",))


def book_purchases(
    requests: DataFrame,
    tables: TableSource,
    warehouse: Warehouse,
    run_day: date,
    policy: DiscountPolicy = DiscountPolicy(),
    every: str | None = None,
) -> DataFrame:
    """Book requests arriving in ascending `request_seq` order, with the same outcomes as a single batch.

    The ledger carries stock and first purchases across batches. Offers are computed and persisted when a run day
    first starts, so a restart doesn't change them.
    """
    offers_marker = f"offers of {run_day}"
    if offers_marker not in warehouse.marks:
        warehouse.commit(
            marks={
                offers_marker: asdict(
                    Offers.of(Ledger(tables, warehouse).store(), run_day, policy)
                )
            }
        )
    booking_fn = partial(
        book,
        run_day=run_day,
        policy=policy,
        offers=Offers(**warehouse.marks[offers_marker]),
    )

    # The order history is large, and each batch needs only the max order ID and the distinct past buyers.
    max_order_id, buyers = materialize_all(
        tables["store_orders"].agg(F.max("orderid").alias("orderid")),
        tables["store_orderlines"].select("customerid").distinct(),
    )
    source_tables = {
        name: tables[name]
        for name in ("store_customers", "store_products", "store_inventory")
    }
    ledger = Ledger(
        source_tables | {"store_orders": max_order_id, "store_orderlines": buyers},
        warehouse,
    )

    def book_batch(batch: DataFrame) -> dict:
        ledger.book(batch, run_day, booking_fn)
        return {}

    run_stream(requests, warehouse, "purchases", book_batch, every=every)
    return warehouse.read(REQUEST_OUTCOMES).drop("orderid")


def track_hourly_demand(
    requests: DataFrame,
    tables: TableSource,
    warehouse: Warehouse,
    every: str | None = None,
) -> DataFrame:
    """Aggregate demand from valid requests by hour and category. A late request updates its event-time hour."""

    def compute_changes(batch: DataFrame) -> dict:
        demand = (
            explode_request_lines(_checked(batch, tables), VALID, "requested_at")
            .groupBy(
                col("requested_at").cast("date").alias("request_date"),
                hour("requested_at").alias("request_hour"),
                "category",
            )
            .agg(
                count_distinct("request_seq").alias("requests"),
                F.sum("quantity").alias("units"),
                total_list_value().alias("list_value"),
            )
        )
        return {
            "upsert": {
                HOURLY_DEMAND: add_to_stored_totals(warehouse, HOURLY_DEMAND, demand)
            }
        }

    run_stream(
        requests.dropDuplicates(["request_seq"]),
        warehouse,
        HOURLY_DEMAND.name,
        compute_changes,
        every=every,
    )
    return warehouse.read(HOURLY_DEMAND)


def raise_stock_alerts(
    requests: DataFrame,
    tables: TableSource,
    warehouse: Warehouse,
    every: str | None = None,
) -> DataFrame:
    """Emit alerts for the first request that makes a product 'low' and the first that makes it 'oversold'.

    Every valid request deducts stock without an availability check, and stock is stored only for requested products.
    Batches must arrive in ascending `request_seq` order.
    """

    def compute_changes(batch: DataFrame) -> dict:
        lines = materialize(
            explode_request_lines(_checked(batch, tables), VALID).select(
                "request_seq", "prod_id", "quantity"
            )
        )
        inventory_before = tables["store_inventory"]
        if STOCK_UNDER_DEMAND in warehouse:
            stored_inventory = materialize(
                warehouse.read(STOCK_UNDER_DEMAND, keys_of=lines)
            )
            inventory_before = inventory_before.join(
                stored_inventory, "prod_id", "left_anti"
            ).unionByName(stored_inventory)
        inventory_after = materialize(
            deduct_stock(inventory_before, lines, only_sold=True)
        )
        return {
            "append": {STOCK_ALERTS: _detect_stock_alerts(lines, inventory_after)},
            "upsert": {STOCK_UNDER_DEMAND: inventory_after.drop("units_taken")},
        }

    run_stream(
        requests.dropDuplicates(["request_seq"]),
        warehouse,
        STOCK_ALERTS.name,
        compute_changes,
        every=every,
    )
    return warehouse.read(STOCK_ALERTS)


def _detect_stock_alerts(lines: DataFrame, inventory_after: DataFrame) -> DataFrame:
    """Return alerts for products that just crossed a threshold. Stock only decreases, so each fires at most once."""

    def meets_alert_condition(stock_col: str) -> Column:
        return when(
            col("alert") == "low", is_low_stock(col(stock_col), col("base"))
        ).otherwise(col(stock_col) < 0)

    triggered_alerts = (
        inventory_after.withColumns(
            {
                "base": units_ever_stocked(),
                "before": expr("quan_in_stock + units_taken"),
            }
        )
        .withColumn("alert", explode(lit(["low", "oversold"])))
        .where(
            meets_alert_condition("quan_in_stock") & ~meets_alert_condition("before")
        )
    )
    demand = (
        lines.join(triggered_alerts, "prod_id")
        .groupBy("prod_id", "alert", "base", "before", "request_seq")
        .agg(F.sum("quantity").alias("units"))
    )
    return (
        running_totals(
            demand, ["prod_id", "alert"], ["request_seq"], taken=col("units")
        )
        .withColumn("stock_left", col("before") - col("taken"))
        .where(meets_alert_condition("stock_left"))
        .groupBy("prod_id", "alert")
        .agg(
            F.min("request_seq").alias("request_seq"),
            F.max("stock_left").alias("stock_left"),
        )
    )


def _checked(batch: DataFrame, tables: TableSource) -> DataFrame:
    return validate_requests(batch, tables["store_customers"], tables["store_products"])
