"""Validate purchase requests before booking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    forall,
    inline_outer,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from reelyard.operators.joins import flagged

VALID = "valid"
UNKNOWN_CUSTOMER = "unknown_customer"
MALFORMED = "malformed"
UNKNOWN_PRODUCT = "unknown_product"

REQUEST_COLUMNS = ("request_seq", "requested_at", "customerid", "prods", "quantities")


def validate_requests(
    requests: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Deduplicate retries and return one row per request with its validation `status`.

    The status reports the first failed check: unknown customer, malformed lists, then unknown product (`bad_line` is
    its position). A valid request also gets `lines`, an array of (line, prod_id, quantity, price, category) in list
    order, so downstream steps don't need to join the catalogue again.
    """
    requests = requests.dropDuplicates(["request_seq"])
    # Each group is bounded by the size of the request row it was exploded from.
    enriched_lines = (
        requests.where(_is_well_formed())
        .select(
            "request_seq",
            posexplode(arrays_zip("prods", "quantities")).alias("index", "item"),
        )
        .selectExpr(
            "request_seq",
            "index + 1 AS line",
            "item.prods AS prod_id",
            "item.quantities AS quantity",
        )
        .join(products.select("prod_id", "price", "category"), "prod_id", "left")
        .groupBy("request_seq")
        .agg(
            sort_array(
                collect_list(struct("line", "prod_id", "quantity", "price", "category"))
            ).alias("lines"),
            F.min(when(col("price").isNull(), col("line"))).alias("bad_line"),
        )
    )
    status = (
        when(~col("known_customer"), UNKNOWN_CUSTOMER)
        .when(col("lines").isNull(), MALFORMED)
        .when(col("bad_line").isNotNull(), UNKNOWN_PRODUCT)
        .otherwise(VALID)
    )
    return (
        flagged(
            requests.join(enriched_lines, "request_seq", "left"),
            customers.select("customerid"),
            "known_customer",
        )
        .withColumn("status", status)
        .select(
            *REQUEST_COLUMNS,
            coalesce(array_size("prods"), lit(0)).alias("line_count"),
            "status",
            when(col("status") == UNKNOWN_PRODUCT, col("bad_line")).alias("bad_line"),
            when(col("status") == VALID, col("lines")).alias("lines"),
        )
    )


def explode_request_lines(
    requests: DataFrame, status: str, *columns: Column | str
) -> DataFrame:
    """Explode validated requests with the given status into one row per line, keeping `request_seq` and `columns`."""
    # These requests all have lines. Using `inline_outer` stops Spark recomputing `lines` for a non-empty check.
    return requests.where(col("status") == status).select(
        "request_seq", *columns, inline_outer("lines")
    )


def _is_well_formed() -> Column:
    line_count = array_size("prods")
    return (
        (line_count > 0)
        & (line_count == array_size("quantities"))
        & forall("quantities", lambda qty: qty >= 1)
    )
