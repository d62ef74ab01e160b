"""The store ledger: the source tables plus all bookings and reorders committed since."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from reelyard.operators.lineage import materialize_with_count, materialize
from reelyard.sources.folders import TableSource
from reelyard.sources.warehouse import Table, Warehouse
from reelyard.store import booking, replenishment
from reelyard.store.admission import ACCEPTED, deduct_stock
from reelyard.store.booking import (
    CURRENT_RULES,
    IGNORED,
    OUTCOME_COLUMNS,
    BookingRules,
    Store,
)
from reelyard.store.cohorts import TIER_FIRST
from reelyard.store.validation import REQUEST_COLUMNS, explode_request_lines

REQUEST_OUTCOMES = Table("request_outcomes", key=("request_seq",))
REJECTED_REQUESTS = Table("refused_requests", key=("request_seq",))
ORDERS = Table("orders", key=("orderid",))
OVERFLOWED_ORDERS = Table("overflowed_orders", key=("orderid",))
ORDER_LINES = Table("order_lines", key=("orderid", "orderlineid"))
CUSTOMER_HISTORY = Table("customer_history")
BUYERS = Table("new_buyers", key=("customerid",))
LAST_ORDERS = Table("last_order_of_each_batch", key=("orderid",))
INVENTORY = Table("inventory", key=("prod_id",))
REORDERS = Table("reorders", key=("date_reordered", "prod_id"))
INVENTORY_WITHOUT_RATIO = Table("inventory_without_ratio", key=("prod_id",))
DAY_SUMMARIES = Table("day_summaries", key=("run_day", "prod_id"))


class DayClosedError(ValueError):
    """Raised for new requests on an already replenished run day, since the new stock must not be sold that day."""


class Ledger:
    """Reads the store's current state from its source tables and a warehouse, and commits changes to the warehouse."""

    def __init__(self, opening: TableSource, warehouse: Warehouse):
        self.opening = opening
        self.warehouse = warehouse

    def inventory(self, keys_of: DataFrame | None = None) -> DataFrame:
        """Return the current inventory, or at least its rows for the products in `keys_of`."""
        if INVENTORY in self.warehouse:
            return self.warehouse.read(INVENTORY, keys_of)
        return self.opening["store_inventory"].selectExpr(
            "prod_id",
            "bigint(quan_in_stock) AS quan_in_stock",
            "bigint(sales) AS sales",
        )

    def store(self) -> Store:
        return Store(
            customers=self.opening["store_customers"],
            products=self.opening["store_products"],
            inventory=self.inventory(),
            orders=self.warehouse.with_stored(ORDERS, self.opening["store_orders"]),
            order_lines=self.warehouse.with_stored(
                ORDER_LINES, self.opening["store_orderlines"]
            ),
            buyers=self.warehouse.with_stored(
                BUYERS, self.opening["store_orderlines"].select("customerid")
            ),
            order_ids=self.warehouse.with_stored(
                LAST_ORDERS, self.opening["store_orders"].select("orderid")
            ),
        )

    def book(
        self,
        requests: DataFrame,
        run_day: date,
        booking_fn: Callable[[DataFrame, Store], DataFrame],
        rules: BookingRules = CURRENT_RULES,
    ) -> DataFrame:
        """Book the requests that have no stored outcome yet, and return the outcomes of all input requests.

        `booking_fn` is `booking.book` or a compatible function. Orders, lines, history, stock and outcomes are written
        in one commit, so booking a request is atomic and idempotent. New requests for an already replenished day
        raise `DayClosedError`.
        """
        is_closed = _day_closed_marker(run_day) in self.warehouse.marks
        if (
            is_closed
            and not self.warehouse.unstored(REQUEST_OUTCOMES, requests).isEmpty()
        ):
            raise DayClosedError(
                f"{run_day} is closed; book the new requests on a later run day"
            )
        if REQUEST_OUTCOMES not in self.warehouse:
            return self._commit(booking_fn(requests, self.store()), run_day, rules)
        stored_outcomes = materialize(
            self.warehouse.read(REQUEST_OUTCOMES, keys_of=requests)
        )
        new_requests, new_count = materialize_with_count(
            requests.join(stored_outcomes, "request_seq", "left_anti")
        )
        return (
            stored_outcomes.unionByName(
                self._commit(booking_fn(new_requests, self.store()), run_day, rules)
            )
            if new_count
            else stored_outcomes
        )

    def replenish(self, run_day: date) -> DataFrame:
        """Reorder based on current stock, close the run day and return its reorder plan. Idempotent per run day."""
        if _day_closed_marker(run_day) not in self.warehouse.marks:
            inventory = self.inventory()
            plan = materialize(replenishment.build_reorder_plan(inventory, run_day))
            restocked = replenishment.restock(inventory, plan)
            empty_lines = inventory.limit(0).selectExpr("prod_id", "0 AS quantity")
            lines_sold = (
                self.lines_sold_on(run_day)
                if ORDER_LINES in self.warehouse
                else empty_lines
            )
            summary = replenishment.build_day_summary(restocked, lines_sold, plan)
            self.warehouse.commit(
                append={
                    REORDERS: plan,
                    DAY_SUMMARIES: summary.withColumn("run_day", lit(run_day)),
                },
                replace={
                    INVENTORY: restocked,
                    INVENTORY_WITHOUT_RATIO: replenishment.filter_undefined_ratio(
                        inventory
                    ),
                },
                marks={_day_closed_marker(run_day): True},
            )
        return self.warehouse.read(REORDERS).where(col("date_reordered") == run_day)

    def summary_of(self, day: date) -> DataFrame:
        """Return the snapshot of each product's stock, sales and reorder taken when the day was closed."""
        return (
            self.warehouse.read(DAY_SUMMARIES)
            .where(col("run_day") == day)
            .drop("run_day")
        )

    def lines_sold_on(self, day: date) -> DataFrame:
        """Return the order lines booked for a run day."""
        return self.warehouse.read(ORDER_LINES).where(col("orderdate") == day)

    def _commit(
        self, booked: DataFrame, run_day: date, rules: BookingRules
    ) -> DataFrame:
        orders = booking.build_orders(booked, run_day)
        lines_sold = explode_request_lines(booked, ACCEPTED, "orderid", "customerid")
        processed = booked.where(col("status") != IGNORED)
        # The first commit writes the full inventory; later commits upsert only the affected products.
        inventory_updates = deduct_stock(
            self.inventory(keys_of=lines_sold),
            lines_sold,
            only_sold=INVENTORY in self.warehouse,
        )
        self.warehouse.commit(
            append={
                REQUEST_OUTCOMES: processed.select(*OUTCOME_COLUMNS),
                ORDERS: orders,
                OVERFLOWED_ORDERS: orders.where(col("totalamount").isNull()).drop(
                    "netamount", "tax", "totalamount"
                ),
                ORDER_LINES: booking.build_order_lines(booked, run_day, rules),
                CUSTOMER_HISTORY: lines_sold.select("customerid", "orderid", "prod_id"),
                BUYERS: booked.where(col("tier") == TIER_FIRST).select("customerid"),
                LAST_ORDERS: orders.select("orderid").orderBy(desc("orderid")).limit(1),
            },
            insert={
                REJECTED_REQUESTS: processed.where(col("status") != ACCEPTED).select(
                    *REQUEST_COLUMNS, "status"
                )
            },
            upsert={INVENTORY: inventory_updates.drop("units_taken")},
        )
        return booked.select(*OUTCOME_COLUMNS)


def _day_closed_marker(run_day: date) -> str:
    return f"replenished {run_day}"
