"""Sketch-based audience size estimates for discounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from reelyard.functions.days import truncate_to_month
from reelyard.store.cohorts import DiscountPolicy, customer_spend

PERCENTILES = (50, 75, 90, 95, 99)

# 2^14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KB per sketch.
SKETCH_BITS = 14

# A percentile's rank error is at most the group size divided by this value.
PERCENTILE_ACCURACY = 10_000


def estimate_category_buyers(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct buyers per category.

    Order lines are scanned once. Cumulative counts merge the monthly sketches, one row per category and month.
    """
    monthly_sketches = (
        order_lines.join(products.select("prod_id", "category"), "prod_id")
        .groupBy("category", truncate_to_month("orderdate").alias("month_start"))
        .agg(
            F.sum("quantity").alias("units"),
            hll_sketch_agg("customerid", SKETCH_BITS).alias("sketch"),
        )
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("category").orderBy("month_start")
    )
    return monthly_sketches.select(
        "category",
        "month_start",
        "units",
        hll_sketch_estimate("sketch").alias("buyers"),
        hll_sketch_estimate(cumulative_sketch).alias("buyers_to_date"),
    )


def estimate_spend_thresholds(
    customers: DataFrame,
    orders: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    policy: DiscountPolicy = DiscountPolicy(),
) -> DataFrame:
    """Estimate percentiles of total customer spend by age group: senior, younger and unknown."""
    age_group = (
        when(col("age").isNull(), "unknown")
        .when(col("age") > policy.older_than, f"over_{policy.older_than}")
        .otherwise(f"up_to_{policy.older_than}")
    )
    estimates = percentile_approx(
        "total_spent", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return (
        customer_spend(orders)
        .join(customers, "customerid")
        .groupBy(age_group.alias("age_group"))
        .agg(
            count("*").alias("customer_count"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("at"),
        )
        .select(
            "age_group", "customer_count", explode("at").alias("percentile", "spend")
        )
        .select("age_group", "percentile", "customer_count", "spend")
    )
