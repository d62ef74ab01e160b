"""Reports on the store's products, customers and order history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelyard.plans.folders import open_output, open_tables
from reelyard.plans.purchases import DEFAULT_RUN_DAY
from reelyard.sources.warehouse import Table
from reelyard.store import audiences, backtest, baskets, cohorts, history

BACKTEST_REORDERS = Table("backtest_reorders", key=("date_reordered", "prod_id"))


def discount_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the low-priced products with the most stock, which qualify for the first-purchase discount."""
    tables = open_tables(spark, input_dir)
    return cohorts.discount_products(
        tables["store_products"], tables["store_inventory"]
    )


def least_sold_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the category with the fewest units sold, which is discounted for best customers."""
    tables = open_tables(spark, input_dir)
    return cohorts.least_sold_category(
        tables["store_products"], tables["store_inventory"]
    )


def best_customers(
    spark: SparkSession, input_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Find the top spenders over age 50 who have bought one of last month's best sellers."""
    return cohorts.best_customers(*_read_customer_history(spark, input_dir), run_day)


def best_customers_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backfill the best customers as of the start of each month."""
    return cohorts.best_customers_by_month(*_read_customer_history(spark, input_dir))


def customer_tiers(
    spark: SparkSession, input_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the pricing tier for each customer's next purchase."""
    return cohorts.customer_tiers(*_read_customer_history(spark, input_dir), run_day)


def monthly_top_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the best sellers for each calendar month, with their rank in the previous month."""
    return cohorts.monthly_top_products(
        open_tables(spark, input_dir)["store_orderlines"]
    )


def reprice_order_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reprice historical orders under both pricing rules and as price times quantity, alongside the amount charged."""
    tables = open_tables(spark, input_dir)
    return history.reprice_orders(
        tables["store_orderlines"], tables["store_products"], tables["store_orders"]
    )


def first_purchase_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group customers into cohorts by first purchase month and count repeat buyers in each later month."""
    return history.first_purchase_cohorts(
        open_tables(spark, input_dir)["store_orderlines"]
    )


def audit_order_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find stored orders with an incorrect tax or total, no lines, or lines inconsistent with the order header."""
    tables = open_tables(spark, input_dir)
    return history.audit_orders(tables["store_orders"], tables["store_orderlines"])


def reconcile_sales_counters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find products whose sales counter does not match the order lines, or that are missing from a table."""
    tables = open_tables(spark, input_dir)
    return history.reconcile_sales_counters(
        tables["store_inventory"], tables["store_orderlines"], tables["store_products"]
    )


def approx_category_buyers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct buyers per category."""
    tables = open_tables(spark, input_dir)
    return audiences.estimate_category_buyers(
        tables["store_orderlines"], tables["store_products"]
    )


def approx_spend_thresholds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate percentiles of total customer spend by age group, to set the best-customer threshold."""
    tables = open_tables(spark, input_dir)
    return audiences.estimate_spend_thresholds(
        tables["store_customers"], tables["store_orders"]
    )


def products_bought_together(
    spark: SparkSession, input_dir: str, k: int = 5, least_orders: int = 2
) -> DataFrame:
    """Find each product's top `k` related-product candidates by strength of co-purchase association."""
    tables = open_tables(spark, input_dir)
    return baskets.find_bought_together(
        tables["store_orderlines"], tables["store_products"], k, least_orders
    )


def backtest_reorder_rule(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the order history against inventory with monthly reorders to measure lost sales under the reorder rule.

    Simulated reorders are written to a separate table; the store's inventory and reorders are not modified.
    """
    tables = open_tables(spark, input_dir)
    monthly_results, reorders = backtest.run_backtest(
        tables["store_orderlines"], tables["store_inventory"]
    )
    open_output(spark, output_dir).commit(replace={BACKTEST_REORDERS: reorders})
    return monthly_results


def _read_customer_history(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    tables = open_tables(spark, input_dir)
    return tables["store_customers"], tables["store_orders"], tables["store_orderlines"]
