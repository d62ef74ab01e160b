"""Find low-stock products and reorder the best sellers among them."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, desc, lit, try_divide, when

from reelyard.operators.ranking import Ordered

LOW_STOCK_RATIO = Decimal("0.2")
REORDER_FACTORS = {"top": Decimal("1.5"), "middle": Decimal("1.2")}
DELIVERY_DAYS = 7


def units_ever_stocked() -> Column:
    """Return an inventory row's stock plus sales. Selling units does not change this total."""
    return col("quan_in_stock").cast("bigint") + col("sales")


def is_low_stock(
    stock: Column, total_units: Column, ratio: Decimal = LOW_STOCK_RATIO
) -> Column:
    """Check `stock / total_units < ratio` exactly, without division. False when `total_units` is 0."""
    threshold = total_units * lit(ratio)
    return ((total_units > 0) & (stock < threshold)) | (
        (total_units < 0) & (stock > threshold)
    )


def filter_undefined_ratio(inventory: DataFrame) -> DataFrame:
    """Return the inventory rows whose stock ratio is undefined because the denominator is 0."""
    return inventory.where(units_ever_stocked() == 0)


def low_stock_ranked(
    inventory: DataFrame, ratio: Decimal = LOW_STOCK_RATIO
) -> DataFrame:
    """Rank low-stock products by sales into terciles. The bottom tercile gets any remainder and isn't reordered."""
    low_stock = inventory.where(
        is_low_stock(col("quan_in_stock"), units_ever_stocked(), ratio)
    ).select(
        "prod_id",
        col("quan_in_stock").cast("bigint"),
        col("sales").cast("bigint"),
        try_divide("quan_in_stock", units_ever_stocked()).alias("stock_ratio"),
    )
    ranking = Ordered.of(low_stock, [], [desc("sales"), "prod_id"])
    tercile_size = ranking.row_count // 3
    group = when(col("sales_rank") <= tercile_size, "top").when(
        col("sales_rank") <= 2 * tercile_size, "middle"
    )
    return ranking.running(sales_rank=lit(1)).select(
        *low_stock.columns, "sales_rank", group.otherwise("none").alias("reorder_group")
    )


def build_reorder_plan(
    inventory: DataFrame, run_day: date, ratio: Decimal = LOW_STOCK_RATIO
) -> DataFrame:
    """Compute the reorder quantity and resulting stock for each product in the top and middle terciles."""
    factors = create_map(
        *(lit(part) for entry in REORDER_FACTORS.items() for part in entry)
    )
    reorder_quantity = units_ever_stocked() * factors[col("reorder_group")]
    return (
        low_stock_ranked(inventory, ratio)
        .where(col("reorder_group").isin(*REORDER_FACTORS))
        .select(
            "prod_id",
            "sales_rank",
            lit(run_day - timedelta(days=1)).alias("date_low"),
            col("quan_in_stock").alias("quan_low"),
            lit(run_day).alias("date_reordered"),
            F.round(reorder_quantity).cast("bigint").alias("quan_reordered"),
            lit(run_day + timedelta(days=DELIVERY_DAYS)).alias("date_expected"),
            F.round(col("quan_in_stock") + reorder_quantity)
            .cast("bigint")
            .alias("new_stock"),
        )
    )


def restock(inventory: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the full inventory with the reorder plan applied. New stock counts from the day it is ordered."""
    return inventory.join(
        plan.select("prod_id", "new_stock"), "prod_id", "left"
    ).select(
        "prod_id",
        coalesce("new_stock", "quan_in_stock").alias("quan_in_stock"),
        col("sales").cast("bigint"),
    )


def build_day_summary(
    closing_inventory: DataFrame, lines_sold: DataFrame, plan: DataFrame
) -> DataFrame:
    """Derive each product's daily summary from the closing inventory, the day's order lines and its reorder plan."""
    units_sold = lines_sold.groupBy("prod_id").agg(
        F.sum("quantity").alias("units_sold")
    )
    return (
        closing_inventory.join(units_sold, "prod_id", "left")
        .join(plan, "prod_id", "left")
        .fillna({"units_sold": 0, "quan_reordered": 0})
        .select(
            "prod_id",
            (coalesce("quan_low", "quan_in_stock") + col("units_sold")).alias(
                "opening_stock"
            ),
            "units_sold",
            "quan_reordered",
            col("quan_in_stock").alias("closing_stock"),
            col("sales").alias("closing_sales"),
        )
    )
