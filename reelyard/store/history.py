"""Reports and audits over the stored orders and order lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    months_between,
    sort_array,
    struct,
    trunc,
    when,
)

from reelyard.functions.days import truncate_to_month
from reelyard.functions.money import LARGE_MONEY_TYPE, MONEY_TYPE, calculate_sales_tax
from reelyard.operators.joins import lookup, union_all
from reelyard.operators.lineage import materialize_with_count
from reelyard.operators.recurrence import evaluate_recurrence
from reelyard.store import pricing

LINES_PER_TASK = 1024
MAX_CENTS = 10**12 - 1


def reprice_orders(
    order_lines: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    lines_per_task: int = LINES_PER_TASK,
) -> DataFrame:
    """Reprice past orders at current prices under the flat, linear (price times quantity) and compounding rules.

    Typical orders are priced by folding over an array of their lines. Orders with more than `lines_per_task` lines
    are evaluated in chunks across the cluster, with the same result.
    """
    lines = order_lines.join(products.select("prod_id", "price"), "prod_id", "left")
    aggregations = [
        count("*").alias("line_count"),
        bool_and(col("price").isNotNull()).alias("all_known"),
        F.sum("price").alias("flat_net"),
        F.sum(col("price") * col("quantity"))
        .cast(LARGE_MONEY_TYPE)
        .alias("linear_net"),
    ]
    sorted_lines = sort_array(
        collect_list(struct("orderlineid", "price", "quantity", lit(1).alias("factor")))
    )
    compounding_net = pricing.net_amount(sorted_lines, pricing.compounding_step).alias(
        "compounding_net"
    )

    large_orders, large_order_count = materialize_with_count(
        order_lines.groupBy("orderid").count().where(col("count") > lines_per_task)
    )
    if large_order_count:
        large_order_lines = lines.join(large_orders, "orderid", "left_semi")
        steps = large_order_lines.selectExpr(
            "orderid", "orderlineid", "price * 100 AS addend", "quantity AS multiplier"
        )
        large_order_amounts = evaluate_recurrence(
            steps.dropna(), "orderid", "orderlineid", MAX_CENTS, lines_per_task
        ).select(
            "orderid",
            (col("value").cast("decimal(20,0)") / 100)
            .cast(MONEY_TYPE)
            .alias("compounding_net"),
        )
        priced = union_all(
            [
                lines.join(large_orders, "orderid", "left_anti")
                .groupBy("orderid")
                .agg(*aggregations, compounding_net),
                large_order_lines.groupBy("orderid")
                .agg(*aggregations)
                .join(large_order_amounts, "orderid", "left"),
            ]
        )
    else:
        priced = lines.groupBy("orderid").agg(*aggregations, compounding_net)
    return priced.join(orders, "orderid", "left").select(
        "orderid",
        "line_count",
        *(
            when(col("all_known"), col(net)).alias(net)
            for net in ("flat_net", "linear_net", "compounding_net")
        ),
        col("netamount").alias("charged_net"),
    )


def first_purchase_cohorts(order_lines: DataFrame) -> DataFrame:
    """Group customers into cohorts by first purchase month and report each cohort's monthly activity."""
    customer_orders = (
        order_lines.where(col("customerid").isNotNull())
        .groupBy("customerid", truncate_to_month("orderdate").alias("month"), "orderid")
        .agg(F.sum("quantity").alias("units"))
    )
    cohorts = order_lines.groupBy("customerid").agg(
        trunc(F.min("orderdate"), "month").alias("cohort_month")
    )
    activity = (
        lookup(customer_orders, cohorts, "customerid")
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_later"),
        )
        .agg(
            count_distinct("customerid").alias("active_customers"),
            count_distinct("orderid").alias("order_count"),
            F.sum("units").alias("units"),
        )
    )
    # Every customer in a cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.select(
        "cohort_month",
        "months_later",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "order_count",
        "units",
    )


def audit_orders(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Find orders with an incorrect tax or total, no lines, or lines with a mismatched date or customer.

    Lines are aggregated before joining to the orders, so both joins are one-to-one regardless of order size.
    """
    counts_by_header = order_lines.groupBy(
        "orderid", struct("orderdate", "customerid").alias("header")
    ).agg(count("*").alias("agreeing"))
    line_counts = counts_by_header.groupBy("orderid").agg(
        F.sum("agreeing").alias("line_count")
    )
    return (
        orders.withColumns(
            {
                "header": struct("orderdate", "customerid"),
                "expected_tax": calculate_sales_tax(col("netamount")),
            }
        )
        .join(counts_by_header, ["orderid", "header"], "left")
        .join(line_counts, "orderid", "left")
        .fillna({"agreeing": 0, "line_count": 0})
        .selectExpr(
            "orderid",
            "expected_tax",
            "tax != expected_tax AS tax_wrong",
            "totalamount != netamount + tax AS total_wrong",
            "line_count",
            "line_count - agreeing AS stray_lines",
        )
        .where("tax_wrong OR total_wrong OR line_count = 0 OR stray_lines > 0")
    )


def reconcile_sales_counters(
    inventory: DataFrame, order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Find products missing from the catalogue or inventory, or whose sales counter doesn't match the order lines."""
    combined_sources = (
        products.selectExpr(
            "prod_id", "true AS listed", "null AS counter", "0L AS units"
        )
        .union(inventory.selectExpr("prod_id", "false", "bigint(sales)", "0L"))
        .union(order_lines.selectExpr("prod_id", "false", "null", "quantity"))
    )
    finding = (
        when(~col("listed"), "unknown_product")
        .when(col("counter_units").isNull(), "no_inventory")
        .when(col("counter_units") != col("line_units"), "counter_differs")
    )
    return (
        combined_sources.groupBy("prod_id")
        .agg(
            bool_or("listed").alias("listed"),
            F.max("counter").alias("counter_units"),
            F.sum("units").alias("line_units"),
        )
        .select("prod_id", finding.alias("finding"), "counter_units", "line_units")
        .where(col("finding").isNotNull())
    )
