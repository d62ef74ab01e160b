"""Backtest of the reorder rule against historical demand to measure lost sales."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, greatest, least, lit, when

from reelyard.functions.days import truncate_to_month, month_start
from reelyard.operators.joins import lookup, union_all
from reelyard.operators.lineage import materialize, stored
from reelyard.store.replenishment import DELIVERY_DAYS, build_reorder_plan

# Used for the empty DataFrames that initialize a backtest.
PLACEHOLDER_DATE = date(2000, 1, 1)


class BacktestResult(NamedTuple):
    """Backtest output: monthly results per product (`months`) and all simulated `reorders`."""

    months: DataFrame
    reorders: DataFrame


def run_backtest(order_lines: DataFrame, inventory: DataFrame) -> BacktestResult:
    """Simulate daily sales against the inventory, reordering at the end of every month that had demand.

    Unmet demand is lost, and reordered stock is available from its expected date. Stock only decreases between
    deliveries, so each month reduces to two sums per product: demand before the delivery date and from it onward.
    """
    before_delivery = dayofmonth("orderdate") < DELIVERY_DAYS
    demand = stored(
        order_lines.where("quantity >= 1")
        .groupBy(truncate_to_month("orderdate").alias("month_start"), "prod_id")
        .agg(
            F.sum(when(before_delivery, col("quantity"))).alias("early"),
            F.sum(when(~before_delivery, col("quantity"))).alias("late"),
        )
        .transform(lookup, inventory.select("prod_id"), "prod_id", "left_semi")
        .sortWithinPartitions("month_start")
    )
    stock = inventory
    plan = build_reorder_plan(inventory.limit(0), PLACEHOLDER_DATE)
    monthly_results = [
        _simulate_month(inventory.limit(0), demand, plan, PLACEHOLDER_DATE)
    ]
    plans = [plan]
    for step, (month,) in enumerate(
        sorted(demand.select("month_start").distinct().collect()), 1
    ):
        stock = materialize(_simulate_month(stock, demand, plan, month), step)
        plan = build_reorder_plan(stock, month_start(month, 1) - timedelta(days=1))
        monthly_results.append(stock)
        plans.append(plan)
    reorders = materialize(union_all(plans).drop("new_stock"))
    monthly_reorders = reorders.select(
        truncate_to_month("date_reordered").alias("month_start"),
        "prod_id",
        "quan_reordered",
    )
    summary = (
        union_all(monthly_results)
        .drop("sales")
        .withColumnRenamed("quan_in_stock", "closing_stock")
    )
    return BacktestResult(
        summary.join(monthly_reorders, ["month_start", "prod_id"], "left").fillna(
            {"quan_reordered": 0}
        ),
        reorders,
    )


def _simulate_month(
    stock: DataFrame, demand: DataFrame, plan: DataFrame, month: date
) -> DataFrame:
    """Simulate one month of sales. After a month without demand, the last reorder is available from the first day."""
    already_delivered = when(
        col("date_expected") < month, col("quan_reordered")
    ).otherwise(0)
    sold_early = greatest(
        least("early", col("quan_in_stock") + already_delivered), lit(0)
    )
    available = col("quan_in_stock") + col("quan_reordered")
    sold = sold_early + greatest(least("late", available - sold_early), lit(0))
    return (
        stock.select("prod_id", "quan_in_stock", "sales")
        .join(demand.where(col("month_start") == month), "prod_id", "left")
        .join(plan, "prod_id", "left")
        .fillna(0, ["early", "late", "quan_reordered"])
        .select(
            lit(month).alias("month_start"),
            "prod_id",
            sold.alias("units_sold"),
            (col("early") + col("late") - sold).alias("units_lost"),
            (available - sold).alias("quan_in_stock"),
            (col("sales") + sold).alias("sales"),
        )
    )
