"""Jobs that book purchase requests and replenish inventory.

The input folder contains the store's initial tables and is read-only. The output folder stores all subsequent
bookings and reorders, and later runs resume from that state. Every job is safe to rerun after an interruption.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelyard.operators.lineage import materialize
from reelyard.plans.folders import open_output, open_tables
from reelyard.sources.folders import TableSource
from reelyard.sources.warehouse import Table
from reelyard.store import booking, replenishment
from reelyard.store.admission import ACCEPTED, Admission, deduct_stock
from reelyard.store.booking import CURRENT_RULES, FLAT_RULES, BookingRules
from reelyard.store.ledger import INVENTORY_WITHOUT_RATIO, REJECTED_REQUESTS, Ledger
from reelyard.store.serial import book_serially
from reelyard.store.validation import (
    REQUEST_COLUMNS,
    VALID,
    validate_requests,
    explode_request_lines,
)

# Jobs never read the system clock, which keeps reruns deterministic.
DEFAULT_RUN_DAY = date(2024, 7, 15)

STOCK_LEVELS = Table("stock_levels", key=("prod_id",))
STOCK_LEVEL_REQUESTS = Table("stock_level_requests", key=("request_seq",))


def purchase_batch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_day: date = DEFAULT_RUN_DAY,
) -> DataFrame:
    """Book a batch of requests: validate, check stock, price by tier, write orders and deduct stock.

    Returns each request's outcome. Rejected requests and orders whose amounts overflow are written to separate tables.
    """
    return _book_batch(_open_ledger(spark, input_dir, output_dir), run_day)


def purchase_batch_flat(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_day: date = DEFAULT_RUN_DAY,
) -> DataFrame:
    """Book a batch under the legacy rules: no stock check, one price per line, discounts by list position."""
    return _book_batch(_open_ledger(spark, input_dir, output_dir), run_day, FLAT_RULES)


def purchase_batch_serial(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_day: date = DEFAULT_RUN_DAY,
) -> DataFrame:
    """Book a batch with sequential semantics: each purchase affects the discounts and tiers of later requests."""
    ledger = _open_ledger(spark, input_dir, output_dir)
    return ledger.book(
        ledger.opening["purchase_requests"],
        run_day,
        partial(book_serially, run_day=run_day),
    )


def purchase_order_lines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_day: date = DEFAULT_RUN_DAY,
) -> DataFrame:
    """Book a batch and return the day's order lines, each with its discount and running total."""
    ledger = _open_ledger(spark, input_dir, output_dir)
    _book_batch(ledger, run_day)
    return ledger.lines_sold_on(run_day).drop("orderid")


def replenish_inventory(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_day: date = DEFAULT_RUN_DAY,
) -> DataFrame:
    """Reorder and restock the top two thirds of low-stock products by sales, once per run day."""
    return _open_ledger(spark, input_dir, output_dir).replenish(run_day)


def close_store_day(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_day: date = DEFAULT_RUN_DAY,
) -> DataFrame:
    """Book the day's purchases, replenish based on the remaining stock, and return a daily summary per product.

    Closing a day is idempotent: a rerun returns the same summary, and late requests belong to another run day.
    """
    ledger = _open_ledger(spark, input_dir, output_dir)
    _book_batch(ledger, run_day)
    ledger.replenish(run_day)
    return ledger.summary_of(run_day)


def validate_purchase_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each request's customer, arrays and products, quarantining the entire request on failure."""
    validated = _checked(open_tables(spark, input_dir))
    rejected = validated.where(col("status") != VALID).select(
        *REQUEST_COLUMNS, "status"
    )
    open_output(spark, output_dir).commit(insert={REJECTED_REQUESTS: rejected})
    return validated.select(
        "request_seq", "customerid", "line_count", "status", "bad_line"
    )


def admit_purchase_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allocate stock to requests in FIFO order and return each request's status and any shortage."""
    admission = _build_admission(open_tables(spark, input_dir))
    return (
        admission.requests()
        .select("request_seq", "status")
        .join(admission.shortages(), "request_seq", "left")
    )


def lost_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the products whose shortages caused rejected requests, with the lost basket value for each."""
    return _build_admission(open_tables(spark, input_dir)).lost_demand()


def discount_cost(
    spark: SparkSession, input_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Compute a batch's discount cost by tier and category without committing the batch."""
    tables = open_tables(spark, input_dir)
    return booking.compute_discount_cost(
        booking.book(tables["purchase_requests"], booking.Store.of(tables), run_day)
    )


def inventory_after_purchases(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update stock levels from requests alone, for cases where orders are priced and booked elsewhere.

    These levels are stored separately from the booking jobs' inventory. Already processed requests are skipped.
    """
    tables = open_tables(spark, input_dir)
    warehouse = open_output(spark, output_dir)
    opening_stock = tables["store_inventory"]
    stock = warehouse.read(STOCK_LEVELS) if STOCK_LEVELS in warehouse else opening_stock
    new_requests = warehouse.unstored(STOCK_LEVEL_REQUESTS, tables["purchase_requests"])
    outcomes = Admission(_checked(tables, new_requests), stock).requests()
    warehouse.commit(
        append={STOCK_LEVEL_REQUESTS: outcomes.select("request_seq", "status")},
        replace={
            STOCK_LEVELS: deduct_stock(
                stock, explode_request_lines(outcomes, ACCEPTED)
            ).drop("units_taken")
        },
    )
    return (
        warehouse.read(STOCK_LEVELS)
        .join(opening_stock.selectExpr("prod_id", "sales AS opening_sales"), "prod_id")
        .selectExpr(
            "prod_id", "sales - opening_sales AS units_taken", "quan_in_stock", "sales"
        )
    )


def low_stock_ranked(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the low-stock products by sales, and quarantine the rows whose stock ratio is undefined."""
    ledger = _open_ledger(spark, input_dir, output_dir)
    inventory = ledger.inventory()
    ledger.warehouse.commit(
        replace={
            INVENTORY_WITHOUT_RATIO: replenishment.filter_undefined_ratio(inventory)
        }
    )
    return replenishment.low_stock_ranked(inventory)


def _open_ledger(spark: SparkSession, input_dir: str, output_dir: str | None) -> Ledger:
    return Ledger(open_tables(spark, input_dir), open_output(spark, output_dir))


def _book_batch(
    ledger: Ledger, run_day: date, rules: BookingRules = CURRENT_RULES
) -> DataFrame:
    book_fn = partial(booking.book, run_day=run_day, rules=rules)
    return ledger.book(ledger.opening["purchase_requests"], run_day, book_fn, rules)


def _checked(tables: TableSource, requests: DataFrame | None = None) -> DataFrame:
    requests = tables["purchase_requests"] if requests is None else requests
    return materialize(
        validate_requests(requests, tables["store_customers"], tables["store_products"])
    )


def _build_admission(tables: TableSource) -> Admission:
    return Admission(_checked(tables), tables["store_inventory"])
