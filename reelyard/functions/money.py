"""Monetary amounts as exact decimals, rounded to cents with ties away from zero (HALF_UP)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

MONEY_TYPE = "decimal(12,2)"
LARGE_MONEY_TYPE = "decimal(32,2)"
TAX_RATE = Decimal("0.1212")


def to_money(amount: Column) -> Column:
    """Round an amount to cents, returning null if it overflows the ten integer digits allowed for an order."""
    return amount.try_cast(MONEY_TYPE)


def calculate_sales_tax(net_amount: Column) -> Column:
    """Calculate the sales tax on a net amount."""
    return to_money(net_amount * lit(TAX_RATE))


def total_list_value() -> Column:
    """Return an aggregate expression for the exact sum of price times quantity."""
    return F.sum(col("price") * col("quantity")).cast(LARGE_MONEY_TYPE)
