"""Stock allocation for valid requests and the resulting inventory updates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, min_by, when

from reelyard.functions.money import total_list_value
from reelyard.operators.allocation import (
    MAX_REPLAY_CLAIMS,
    find_contested_claims,
    refused_requests,
)
from reelyard.operators.joins import flagged
from reelyard.operators.ranking import Ordered
from reelyard.store.validation import VALID, explode_request_lines

ACCEPTED = "accepted"
OUT_OF_STOCK = "out_of_stock"


class Admission:
    """The result of allocating stock to validated requests in `request_seq` order, with no partial fulfilment.

    Products without an inventory row have unlimited stock. `validated` is read repeatedly and should be materialized.
    """

    def __init__(
        self,
        validated: DataFrame,
        inventory: DataFrame,
        replay_claims: int = MAX_REPLAY_CLAIMS,
    ):
        claims = explode_request_lines(validated, VALID).selectExpr(
            "request_seq AS request", "prod_id AS item", "quantity AS units"
        )
        stock = inventory.selectExpr("prod_id AS item", "quan_in_stock AS stock")
        self._checked = validated
        self._queue = Ordered.of(
            find_contested_claims(claims, stock), ["item"], ["request"]
        )
        self._refused = refused_requests(self._queue, replay_claims)

    def requests(self) -> DataFrame:
        """Return the validated requests, with status 'valid' resolved to 'accepted' or 'out_of_stock'."""
        status = when(col("short"), OUT_OF_STOCK).when(col("status") == VALID, ACCEPTED)
        return (
            flagged(self._checked, self._refused.toDF("request_seq"), "short")
            .withColumn("status", status.otherwise(col("status")))
            .drop("short")
        )

    def shortages(self) -> DataFrame:
        """Return each out-of-stock request's first unfulfillable line and the stock available to that line."""
        available_stock = (
            self._queue.with_rows(flagged(self._queue.rows, self._refused, "short"))
            .running(taken=when(col("short"), 0).otherwise(col("units")))
            .where("short")
            .selectExpr(
                "request AS request_seq",
                "item AS prod_id",
                "stock - taken AS stock_found",
            )
        )
        cumulative_units = F.sum("quantity").over(
            Window.partitionBy("request_seq", "prod_id").orderBy("line")
        )
        return (
            explode_request_lines(self._checked, VALID)
            .join(available_stock, ["request_seq", "prod_id"])
            .withColumn(
                "stock_left", col("stock_found") - cumulative_units + col("quantity")
            )
            .where(col("quantity") > col("stock_left"))
            .groupBy("request_seq")
            .agg(
                F.min("line").alias("short_line"),
                min_by("prod_id", "line").alias("short_prod_id"),
                min_by("stock_left", "line").alias("stock_left"),
            )
        )

    def lost_demand(self) -> DataFrame:
        """Aggregate lost demand by product, attributing each rejected basket to its first out-of-stock product."""
        return (
            explode_request_lines(
                self._checked.join(self.shortages(), "request_seq"),
                VALID,
                "customerid",
                "short_prod_id",
            )
            .groupBy(col("short_prod_id").alias("prod_id"))
            .agg(
                count_if(col("line") == 1).alias("lost_requests"),
                count_distinct("customerid").alias("lost_customers"),
                F.min("request_seq").alias("first_request_seq"),
                F.sum("quantity").alias("lost_units"),
                total_list_value().alias("lost_value"),
            )
        )


def deduct_stock(
    inventory: DataFrame, lines: DataFrame, only_sold: bool = False
) -> DataFrame:
    """Deduct sold units from the inventory and add `units_taken`. If `only_sold` is set, omit unsold products."""
    units_sold = lines.groupBy("prod_id").agg(F.sum("quantity").alias("units_taken"))
    return (
        inventory.join(units_sold, "prod_id", "inner" if only_sold else "left")
        .fillna({"units_taken": 0})
        .selectExpr(
            "prod_id",
            "units_taken",
            "quan_in_stock - units_taken AS quan_in_stock",
            "sales + units_taken AS sales",
        )
    )
