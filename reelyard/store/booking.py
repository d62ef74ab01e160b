"""Conversion of a batch of purchase requests into priced orders."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    lit,
    when,
    zip_with,
)

from reelyard.functions.money import total_list_value
from reelyard.operators.concurrency import run_concurrently
from reelyard.operators.joins import flagged
from reelyard.operators.lineage import materialize
from reelyard.operators.ranking import running_totals
from reelyard.sources.folders import TableSource
from reelyard.store import cohorts, pricing
from reelyard.store.admission import ACCEPTED, Admission
from reelyard.store.cohorts import TIER_BEST, TIER_FIRST, TIER_REGULAR, DiscountPolicy
from reelyard.store.validation import (
    UNKNOWN_PRODUCT,
    VALID,
    validate_requests,
    explode_request_lines,
)

IGNORED = "ignored"

OUTCOME_COLUMNS = (
    "request_seq",
    "customerid",
    "status",
    "orderid",
    "tier",
    "netamount",
    "tax",
    "totalamount",
)


@dataclass(frozen=True)
class Store:
    """A snapshot of the store's tables. The order lines also serve as the customers' purchase history.

    Accepting a request needs only the `buyers` and the maximum of `order_ids`, not the full history.
    """

    customers: DataFrame
    products: DataFrame
    inventory: DataFrame
    orders: DataFrame
    order_lines: DataFrame
    buyers: DataFrame
    order_ids: DataFrame

    @classmethod
    def of(cls, tables: TableSource) -> "Store":
        return cls(
            tables["store_customers"],
            tables["store_products"],
            tables["store_inventory"],
            tables["store_orders"],
            tables["store_orderlines"],
            tables["store_orderlines"].select("customerid"),
            tables["store_orders"].select("orderid"),
        )


@dataclass(frozen=True)
class BookingRules:
    """Rules for accepting and pricing requests."""

    step: pricing.PricingStep
    checks_stock: bool
    ignores_unknown_products: bool
    discounts_by_position: bool


CURRENT_RULES = BookingRules(
    pricing.compounding_step,
    checks_stock=True,
    ignores_unknown_products=False,
    discounts_by_position=False,
)
FLAT_RULES = BookingRules(
    pricing.flat_step,
    checks_stock=False,
    ignores_unknown_products=True,
    discounts_by_position=True,
)


@dataclass(frozen=True)
class Offers:
    """Discount eligibility lookups. The policy bounds their size, so they are collected to the driver."""

    discount_products: list[int]
    best_customers: list[int]
    slow_category: int | None

    @classmethod
    def of(
        cls, store: Store, run_day: date, policy: DiscountPolicy = DiscountPolicy()
    ) -> "Offers":
        products, customers, category = run_concurrently(
            store.products.sparkSession,
            cohorts.discount_products(store.products, store.inventory, policy).collect,
            cohorts.best_customers(
                store.customers, store.orders, store.order_lines, run_day, policy
            ).collect,
            cohorts.least_sold_category(store.products, store.inventory).first,
        )
        return cls(
            [
                row.prod_id
                for row in sorted(products, key=lambda row: row.list_position)
            ],
            sorted(row.customerid for row in customers),
            category.category if category else None,
        )


def book(
    requests: DataFrame,
    store: Store,
    run_day: date,
    rules: BookingRules = CURRENT_RULES,
    policy: DiscountPolicy = DiscountPolicy(),
    offers: Offers | None = None,
) -> DataFrame:
    """Validate, accept and price a batch. By default, `offers` are computed from the store's state before the batch.

    Returns one materialized row per request, with `OUTCOME_COLUMNS`, the original request and the discounted `lines`.
    """
    accepted, offers = run_concurrently(
        requests.sparkSession,
        lambda: accept_requests(requests, store, rules),
        lambda: offers or Offers.of(store, run_day, policy),
    )
    discount_product_ids = lit(offers.discount_products).cast("array<bigint>")

    def is_on_discount_list(line: Column) -> Column:
        if rules.discounts_by_position:
            return get(discount_product_ids, line["line"] - 1) == line["prod_id"]
        return array_contains(discount_product_ids, line["prod_id"])

    tier = get_tier(_isin_ids("customerid", offers.best_customers))
    lines = pricing.apply_discounts(
        col("tier"),
        is_on_discount_list,
        lambda line: line["category"] == lit(offers.slow_category),
        policy,
    )
    return materialize(
        pricing.with_amounts(
            accepted.withColumn("tier", tier).withColumn("lines", lines), rules.step
        )
    )


def accept_requests(
    requests: DataFrame, store: Store, rules: BookingRules
) -> DataFrame:
    """Assign each request its final status. Accepted requests keep their lines, and `is_first` flags first purchases.

    `turn` is the running count of accepted requests, used to assign consecutive `orderid`s after the current maximum.
    """
    validated, max_order_id = run_concurrently(
        requests.sparkSession,
        lambda: materialize(
            validate_requests(requests, store.customers, store.products)
        ),
        lambda: store.order_ids.agg(F.max("orderid")).first()[0] or 0,
    )
    outcomes = (
        Admission(validated, store.inventory).requests()
        if rules.checks_stock
        else validated
    )
    status_mapping = {VALID: ACCEPTED} | (
        {UNKNOWN_PRODUCT: IGNORED} if rules.ignores_unknown_products else {}
    )
    outcomes = outcomes.replace(status_mapping, subset="status")
    is_accepted = col("status") == ACCEPTED

    first_purchases = (
        outcomes.where(is_accepted)
        .groupBy("customerid")
        .agg(F.min("request_seq").alias("request_seq"))
        .join(store.buyers.distinct(), "customerid", "left_anti")
        .select("request_seq")
    )
    outcomes = running_totals(
        outcomes, [], ["request_seq"], turn=is_accepted.cast("int")
    )
    return flagged(outcomes, first_purchases, "is_first").withColumns(
        {
            "orderid": when(is_accepted, col("turn") + max_order_id),
            "lines": when(is_accepted, col("lines")),
        }
    )


def get_tier(is_best: Column) -> Column:
    """Return the pricing tier for a row from `accept_requests`, or null if the request was not accepted."""
    tier = (
        when(col("is_first"), TIER_FIRST)
        .when(is_best, TIER_BEST)
        .otherwise(TIER_REGULAR)
    )
    return when(col("status") == ACCEPTED, tier)


def build_orders(booked: DataFrame, run_day: date) -> DataFrame:
    """Build one order per accepted request, dated `run_day`."""
    return booked.where(col("status") == ACCEPTED).select(
        "orderid",
        lit(run_day).alias("orderdate"),
        "customerid",
        "netamount",
        "tax",
        "totalamount",
        "request_seq",
    )


def build_order_lines(
    booked: DataFrame, run_day: date, rules: BookingRules = CURRENT_RULES
) -> DataFrame:
    """Build one row per accepted line, with its discount factor and the order's running net amount."""
    lines_with_running_net = zip_with(
        "lines",
        pricing.running_net_amounts(col("lines"), rules.step),
        lambda line, net: line.withField("running_net", net),
    )
    return explode_request_lines(
        booked.withColumn("lines", lines_with_running_net),
        ACCEPTED,
        "orderid",
        "customerid",
    ).select(
        "orderid",
        "request_seq",
        col("line").cast("bigint").alias("orderlineid"),
        "customerid",
        "prod_id",
        "quantity",
        lit(run_day).alias("orderdate"),
        "price",
        "factor",
        "running_net",
    )


def compute_discount_cost(booked: DataFrame) -> DataFrame:
    """Aggregate discount cost by tier and category, computing each line independently and without rounding."""
    discount_amount = (
        col("price") * col("quantity") * (1 - col("factor")).cast("decimal(3,2)")
    )
    return (
        explode_request_lines(booked, ACCEPTED, "tier")
        .groupBy("tier", "category")
        .agg(
            count_distinct("request_seq").alias("requests"),
            count("*").alias("line_count"),
            count_if(col("factor") < 1).alias("discounted_lines"),
            F.sum("quantity").alias("units"),
            total_list_value().alias("list_value"),
            F.sum(discount_amount).cast("decimal(34,4)").alias("discount_value"),
        )
    )


def _isin_ids(column: str, ids: list[int]) -> Column:
    """Build an IN predicate in a single JVM call; `Column.isin` would make several calls per id."""
    return expr(f"{column} IN ({', '.join(f'{value:d}L' for value in ids) or 'NULL'})")
