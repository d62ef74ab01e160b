"""Book a batch with serial semantics: each request is priced with offers that reflect all earlier requests.

Acceptance doesn't depend on prices, so it is computed first. That determines stock and sales throughout the batch,
and therefore the discount list and least-sold category at every `turn` (position in the processing order). Only
best-customer status has a circular dependency, through the amounts charged; it is solved by fixed-point iteration.
"""

from datetime import date
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    when,
)

from reelyard.operators.concurrency import run_concurrently
from reelyard.operators.joins import flagged, lookup
from reelyard.operators.leaderboard import Standings, find_top_k_before_change
from reelyard.operators.lineage import materialize, materialize_with_metrics
from reelyard.store import cohorts, pricing
from reelyard.store.admission import ACCEPTED
from reelyard.store.booking import CURRENT_RULES, Store, accept_requests, get_tier
from reelyard.store.cohorts import DiscountPolicy
from reelyard.store.validation import explode_request_lines


def book_serially(
    requests: DataFrame,
    store: Store,
    run_day: date,
    policy: DiscountPolicy = DiscountPolicy(),
) -> DataFrame:
    """Book requests like `booking.book` under the current rules, but recompute offers for every accepted request."""
    decisions = materialize(accept_requests(requests, store, CURRENT_RULES))
    lines = explode_request_lines(decisions, ACCEPTED, "turn", "customerid")
    seniors = cohorts.get_senior_customers(store.customers, policy)
    discounted_products, least_sold_categories, best_seller_buyers, spend = (
        run_concurrently(
            requests.sparkSession,
            lambda: materialize(_get_discounted_products(lines, store, policy)),
            lambda: materialize(_get_least_sold_categories(lines, store)),
            lambda: materialize(_get_best_seller_buyers(lines, store, run_day, policy)),
            lambda: materialize(
                cohorts.customer_spend(store.orders).join(
                    seniors, "customerid", "left_semi"
                )
            ),
        )
    )
    with_offers = decisions.join(discounted_products, "turn", "left").join(
        least_sold_categories, "turn", "left"
    )

    def apply_tier_discounts(tier: Column) -> Column:
        return pricing.apply_discounts(
            tier,
            lambda line: array_contains("listed", line["prod_id"]),
            lambda line: line["category"] == col("slowest"),
            policy,
        )

    def calculate_charge(is_best: bool) -> Column:
        net = pricing.net_amount(
            apply_tier_discounts(get_tier(lit(is_best))), CURRENT_RULES.step
        )
        return coalesce(pricing.total_amount(net), lit(0))

    senior_orders = with_offers.where(col("status") == ACCEPTED).join(
        seniors, "customerid", "left_semi"
    )
    charges = lookup(senior_orders, best_seller_buyers, "customerid", "left").select(
        col("turn").alias("moment"),
        col("customerid").alias("member"),
        coalesce(col("fan_since") < col("turn"), lit(False)).alias("eligible"),
        calculate_charge(True).alias("if_best"),
        calculate_charge(False).alias("if_not"),
    )
    tiered = flagged(
        with_offers,
        _find_best_customer_turns(spend.toDF("member", "score"), charges, policy),
        "is_best",
    )
    tiered = tiered.withColumn("tier", get_tier(col("is_best"))).withColumn(
        "lines", apply_tier_discounts(col("tier"))
    )
    return materialize(
        pricing.with_amounts(
            tiered.drop("listed", "slowest", "is_best"), CURRENT_RULES.step
        )
    )


def _get_discounted_products(
    lines: DataFrame, store: Store, policy: DiscountPolicy
) -> DataFrame:
    """Return the requested products that are on the discount list as of each turn."""
    initial_scores = cohorts.get_discount_candidates(
        store.products, store.inventory, policy
    ).selectExpr("prod_id AS member", "quan_in_stock AS score")
    deltas = (
        lines.groupBy(col("turn").alias("moment"), col("prod_id").alias("member"))
        .agg((-F.sum("quantity")).alias("delta"))
        .transform(lookup, initial_scores, "member", "left_semi")
    )
    return (
        find_top_k_before_change(initial_scores, deltas, policy.discount_list_length)
        .groupBy(col("moment").alias("turn"))
        .agg(collect_list("member").alias("listed"))
    )


def _get_least_sold_categories(lines: DataFrame, store: Store) -> DataFrame:
    """Return the least-sold category as of each turn, if the request has a line in that category."""
    initial_scores = cohorts.category_sales(store.products, store.inventory).selectExpr(
        "category AS member", "-units_sold AS score"
    )
    deltas = (
        flagged(lines, store.inventory.select("prod_id"), "has_counter")
        .groupBy(col("turn").alias("moment"), col("category").alias("member"))
        .agg(
            F.sum(when(col("has_counter"), -col("quantity")).otherwise(0)).alias(
                "delta"
            )
        )
        .transform(lookup, initial_scores, "member", "left_semi")
    )
    return find_top_k_before_change(initial_scores, deltas, 1).toDF("turn", "slowest")


def _get_best_seller_buyers(
    lines: DataFrame, store: Store, run_day: date, policy: DiscountPolicy
) -> DataFrame:
    """Return the turn at which each customer first bought one of last month's best sellers (0 if before the batch)."""
    best_sellers = cohorts.last_months_top_products(store.order_lines, run_day, policy)
    return (
        store.order_lines.selectExpr("customerid", "prod_id", "0L AS turn")
        .unionByName(lines.select("customerid", "prod_id", "turn"))
        .join(broadcast(best_sellers), "prod_id")
        .groupBy("customerid")
        .agg(F.min("turn").alias("fan_since"))
    )


def _find_best_customer_turns(
    spend: DataFrame, charges: DataFrame, policy: DiscountPolicy
) -> DataFrame:
    """Return the turns at which the buyer is a best customer.

    Most buyers are always or never top spenders, regardless of which of the two charges applies to each order. For
    the rest, the tier depends only on earlier charges. Each iteration therefore corrects at least the earliest wrong
    charge, and the next resumes from there. Once no charge changes, the result matches sequential processing.
    """
    charges = materialize(charges)
    bounds = charges.selectExpr(
        "*", "least(if_best, if_not) AS least", "greatest(if_best, if_not) AS greatest"
    )
    standings = Standings.of(spend, bounds, policy.top_spenders)
    guaranteed_turns = (
        charges.where("eligible")
        .join(standings.always, "member", "left_semi")
        .selectExpr("moment AS turn")
    )
    if standings.contested is None:
        return guaranteed_turns

    initial_top_spenders = (
        spend.orderBy(desc("score"), "member")
        .limit(policy.top_spenders)
        .select("member")
    )
    unresolved = charges.join(standings.contested, "member", "left_semi").withColumn(
        "delta", col("if_not")
    )
    state = materialize(
        _recompute_spend_deltas(
            unresolved.withColumn("is_best", lit(False)), initial_top_spenders, 0
        )
    )
    resolved_through = 0
    for iteration in count(1):
        top_spenders = standings.contested_leaders(
            spend, state.select("moment", "member", "delta"), resolved_through
        )
        first_changed = F.min(when(col("changed"), col("moment")))
        state, metrics = materialize_with_metrics(
            _recompute_spend_deltas(state, top_spenders, resolved_through),
            iteration,
            first_changed=first_changed,
        )
        resolved_through = metrics["first_changed"]
        if resolved_through is None:
            return guaranteed_turns.union(state.where("is_best").select("moment"))


def _recompute_spend_deltas(
    charges: DataFrame, top_spenders: DataFrame, after_turn: int
) -> DataFrame:
    """Recompute the spend increment (`delta`) of each order after `after_turn` from its buyer's top-spender status."""
    is_best = when(
        col("moment") > after_turn, col("leads") & col("eligible")
    ).otherwise(col("is_best"))
    charge = when(col("is_best"), col("if_best")).otherwise(col("if_not"))
    return (
        flagged(charges, top_spenders, "leads")
        .withColumn("is_best", is_best)
        .withColumns({"delta": charge, "changed": charge != col("delta")})
        .drop("leads")
    )
