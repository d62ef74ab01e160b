"""Row-level column expressions that price an order from its array of lines.

The amount is rounded to cents after every line, so it must be a fold in line order rather than a sum.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    col,
    concat,
    element_at,
    lit,
    transform,
    when,
)

from reelyard.functions.money import MONEY_TYPE, calculate_sales_tax, to_money
from reelyard.store.cohorts import TIER_BEST, TIER_FIRST, DiscountPolicy

PricingStep = Callable[[Column, Column], Column]
LinePredicate = Callable[[Column], Column]


def compounding_step(net: Column, line: Column) -> Column:
    """Apply the current rule: add the discounted price to the running amount, then multiply by the quantity."""
    return to_money((net + line["price"] * line["factor"]) * line["quantity"])


def flat_step(net: Column, line: Column) -> Column:
    """Apply the legacy rule: add the discounted price once, regardless of quantity."""
    return to_money(net + line["price"] * line["factor"])


def apply_discounts(
    tier: Column,
    on_discount_list: LinePredicate,
    in_least_sold_category: LinePredicate,
    policy: DiscountPolicy,
) -> Column:
    """Return the `lines` column with a price `factor` added to each line, based on the order's tier."""

    def with_factor(line: Column) -> Column:
        factor = (
            when(
                (tier == TIER_FIRST) & on_discount_list(line),
                policy.first_purchase_factor,
            )
            .when(
                (tier == TIER_BEST) & in_least_sold_category(line),
                policy.best_customer_factor,
            )
            .otherwise(1)
        )
        return line.withField("factor", factor.cast("decimal(3,2)"))

    return transform("lines", with_factor)


def net_amount(lines: Column, step: PricingStep) -> Column:
    """Return the net amount after the last line, or null if any step overflows."""
    return aggregate(lines, lit(0).cast(MONEY_TYPE), step)


def running_net_amounts(lines: Column, step: PricingStep) -> Column:
    """Return an array of the net amount after each line, truncated before the first line that overflows."""

    def append_amount(acc: Column, line: Column) -> Column:
        previous_net = element_at(acc, -1)
        return when(previous_net.isNull(), acc).otherwise(
            concat(acc, array(step(previous_net, line)))
        )

    return aggregate(
        lines,
        array(lit(0).cast(MONEY_TYPE)),
        append_amount,
        lambda acc: array_compact(F.slice(acc, 2, array_size(acc))),
    )


def total_amount(net: Column) -> Column:
    """Return the net amount plus tax, or null on overflow."""
    return to_money(net + calculate_sales_tax(net))


def with_amounts(orders: DataFrame, step: PricingStep) -> DataFrame:
    """Add `netamount`, `tax` and `totalamount` for the discounted `lines`; all three are null on overflow."""
    return (
        orders.withColumn("netamount", net_amount(col("lines"), step))
        .withColumn("totalamount", total_amount(col("netamount")))
        .withColumn("netamount", when(col("totalamount").isNotNull(), col("netamount")))
        .withColumn("tax", calculate_sales_tax(col("netamount")))
    )
