"""Selection of the products, customers and category that qualify for discounts."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    lag,
    lead,
    lit,
    when,
)

from reelyard.functions.days import is_in_month, truncate_to_month, month_start
from reelyard.operators.joins import flagged
from reelyard.operators.lineage import materialize, materialize_with_metrics
from reelyard.operators.ranking import top_k, top_k_per_group

TIER_FIRST = "first"
TIER_BEST = "best"
TIER_REGULAR = "regular"

TOTAL_SPENT_TYPE = "decimal(22,2)"


@dataclass(frozen=True)
class DiscountPolicy:
    """Eligibility thresholds and price factors for discounts."""

    cheap_below: Decimal = Decimal(15)
    discount_list_length: int = 50
    first_purchase_factor: Decimal = Decimal("0.85")
    older_than: int = 50
    top_spenders: int = 1000
    top_products: int = 50
    best_customer_factor: Decimal = Decimal("0.80")


def get_discount_candidates(
    products: DataFrame, inventory: DataFrame, policy: DiscountPolicy = DiscountPolicy()
) -> DataFrame:
    """Return the discount list candidates: products below the price threshold that have an inventory row."""
    low_priced = products.where(col("price") < policy.cheap_below)
    return low_priced.join(inventory, "prod_id").selectExpr(
        "prod_id", "price", "bigint(quan_in_stock) AS quan_in_stock"
    )


def discount_products(
    products: DataFrame, inventory: DataFrame, policy: DiscountPolicy = DiscountPolicy()
) -> DataFrame:
    """Return the low-priced products with the most stock, which are discounted on a first purchase."""
    order_by = [desc("quan_in_stock"), "prod_id"]
    ranked = top_k(
        get_discount_candidates(products, inventory, policy),
        order_by,
        policy.discount_list_length,
        "list_position",
    )
    return ranked.select("list_position", "prod_id", "price", "quan_in_stock")


def category_sales(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Sum the inventory sales counters and count the products with an inventory row, per category."""
    return (
        products.join(inventory, "prod_id")
        .groupBy("category")
        .agg(F.sum("sales").alias("units_sold"), count("*").alias("products"))
    )


def least_sold_category(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the category with the fewest units sold, which is discounted for best customers."""
    return (
        category_sales(products, inventory).orderBy("units_sold", "category").limit(1)
    )


def last_months_top_products(
    order_lines: DataFrame, run_day: date, policy: DiscountPolicy = DiscountPolicy()
) -> DataFrame:
    """Return the ids of the best sellers in the calendar month before `run_day`."""
    return (
        order_lines.where(is_in_month("orderdate", month_start(run_day, -1)))
        .groupBy("prod_id")
        .agg(F.sum("quantity").alias("units"))
        .orderBy(desc("units"), "prod_id")
        .limit(policy.top_products)
        .select("prod_id")
    )


def get_senior_customers(
    customers: DataFrame, policy: DiscountPolicy = DiscountPolicy()
) -> DataFrame:
    """Return the ids of customers who meet the age requirement for the best-customer tier."""
    return customers.where(col("age") > policy.older_than).select("customerid")


def customer_spend(orders: DataFrame) -> DataFrame:
    """Compute the total spend of each customer with at least one order."""
    return orders.groupBy("customerid").agg(
        coalesce(F.sum("totalamount"), lit(0))
        .cast(TOTAL_SPENT_TYPE)
        .alias("total_spent")
    )


def best_customers(
    customers: DataFrame,
    orders: DataFrame,
    order_lines: DataFrame,
    run_day: date,
    policy: DiscountPolicy = DiscountPolicy(),
) -> DataFrame:
    """Return the top senior spenders who have ever bought one of last month's best sellers.

    The policy bounds the size of both top-k lists, so they are broadcast to avoid shuffling the order lines.
    """
    senior_spend = customer_spend(orders).join(
        get_senior_customers(customers, policy), "customerid", "left_semi"
    )
    top_spenders = top_k(
        senior_spend,
        [desc("total_spent"), "customerid"],
        policy.top_spenders,
        "spend_rank",
    )
    return (
        order_lines.join(
            broadcast(last_months_top_products(order_lines, run_day, policy)),
            "prod_id",
            "left_semi",
        )
        .join(broadcast(top_spenders), "customerid")
        .select("customerid", "spend_rank", "total_spent")
        .distinct()
    )


def customer_tiers(
    customers: DataFrame,
    orders: DataFrame,
    order_lines: DataFrame,
    run_day: date,
    policy: DiscountPolicy = DiscountPolicy(),
) -> DataFrame:
    """Return the pricing tier for each customer's next purchase."""
    line_counts = order_lines.groupBy("customerid").agg(
        count("*").alias("history_lines")
    )
    best_customer_ids = best_customers(
        customers, orders, order_lines, run_day, policy
    ).select("customerid")
    tier = (
        when(col("history_lines") == 0, TIER_FIRST)
        .when(col("is_best"), TIER_BEST)
        .otherwise(TIER_REGULAR)
    )
    return (
        flagged(
            customers.join(line_counts, "customerid", "left"),
            broadcast(best_customer_ids),
            "is_best",
        )
        .fillna({"history_lines": 0})
        .select("customerid", "history_lines", tier.alias("tier"))
    )


def monthly_top_products(
    order_lines: DataFrame, policy: DiscountPolicy = DiscountPolicy()
) -> DataFrame:
    """Return each calendar month's best sellers, with their rank in the previous month."""
    product_window = Window.partitionBy("prod_id").orderBy("month_start")
    ranked_last_month = lag("month_start").over(product_window) == add_months(
        "month_start", -1
    )
    return _rank_monthly_best_sellers(order_lines, policy).select(
        "month_start",
        "place",
        "prod_id",
        "units",
        when(ranked_last_month, lag("place").over(product_window)).alias(
            "previous_place"
        ),
    )


def best_customers_by_month(
    customers: DataFrame,
    orders: DataFrame,
    order_lines: DataFrame,
    policy: DiscountPolicy = DiscountPolicy(),
) -> DataFrame:
    """Compute the best customers as of the end of every month with sales, in a single pass."""
    best_sellers, metrics = materialize_with_metrics(
        _rank_monthly_best_sellers(order_lines, policy).select(
            add_months("month_start", 1).alias("as_of"), "prod_id"
        ),
        months=collect_set("as_of"),
    )
    # A customer's cumulative spend is valid from the month after an order until the month after their next order.
    customer_window = Window.partitionBy("customerid").orderBy("since")
    effective_months = F.filter(
        lit(metrics["months"]).cast("array<date>"),
        lambda as_of: (as_of >= col("since"))
        & (col("until").isNull() | (as_of < col("until"))),
    )
    senior_spend = (
        orders.groupBy(
            "customerid", add_months(truncate_to_month("orderdate"), 1).alias("since")
        )
        .agg(F.sum("totalamount").alias("spent"))
        .join(get_senior_customers(customers, policy), "customerid")
        .withColumns(
            {
                "total_spent": F.sum("spent").over(customer_window),
                "until": lead("since").over(customer_window),
            }
        )
        .select(
            explode(effective_months).alias("as_of"),
            "customerid",
            col("total_spent").cast(TOTAL_SPENT_TYPE),
        )
    )
    top_spenders = materialize(
        top_k_per_group(
            senior_spend,
            ["as_of"],
            [desc("total_spent"), "customerid"],
            policy.top_spenders,
            "spend_rank",
        )
    )
    # Each broadcast table holds only one top-k list per calendar month.
    qualifying_purchases = (
        order_lines.join(broadcast(best_sellers), "prod_id", "left_semi")
        .join(broadcast(top_spenders), "customerid", "left_semi")
        .groupBy("customerid", "prod_id")
        .agg(F.min("orderdate").alias("first_bought"))
        .join(broadcast(best_sellers), "prod_id")
        .where(col("first_bought") < col("as_of"))
    )
    return top_spenders.join(
        qualifying_purchases, ["as_of", "customerid"], "left_semi"
    ).select("as_of", "customerid", "spend_rank", "total_spent")


def _rank_monthly_best_sellers(
    order_lines: DataFrame, policy: DiscountPolicy
) -> DataFrame:
    monthly_sales = order_lines.groupBy(
        truncate_to_month("orderdate").alias("month_start"), "prod_id"
    ).agg(F.sum("quantity").alias("units"))
    return top_k_per_group(
        monthly_sales, ["month_start"], [desc("units"), "prod_id"], policy.top_products
    )
