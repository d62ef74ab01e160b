from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col

from reelyard.functions.days import to_epoch_day, month_start, seconds_to_days
from reelyard.functions.money import calculate_sales_tax, to_money
from reelyard.functions.numbers import to_float, to_int
from tests.support.odd_tables import INVALID_NUMBER_STRINGS
from tests.support.tables import create_df


def evaluate_expressions(spark, values, dtype, *expressions):
    rows = (
        create_df(spark, [(value,) for value in values], f"x {dtype}")
        .select("x", *expressions)
        .collect()
    )
    return {row[0]: tuple(row[1:]) for row in rows}


def test_numeric_strings_are_parsed_strictly(spark):
    expected = {
        " 12 ": (12, 12.0),
        "+12": (12, 12.0),
        "0012": (12, 12.0),
        "8.9": (8, 8.9),
        "-8.9": (-8, -8.9),
        "9" * 18: (10**18 - 1, 1e18),
    } | dict.fromkeys(INVALID_NUMBER_STRINGS, (None, None))
    assert (
        evaluate_expressions(spark, expected, "STRING", to_int("x"), to_float("x"))
        == expected
    )


def test_to_float_normalizes_negative_zero(spark):
    assert evaluate_expressions(
        spark, ["-0.0"], "STRING", to_float("x").cast("string")
    ) == {"-0.0": ("0.0",)}


def test_seconds_to_days_truncates_and_to_epoch_day_floors(spark):
    expected = {
        -86401: (-1, -2),
        -86400: (-1, -1),
        -1: (0, -1),
        86399: (0, 0),
        86400: (1, 1),
    }
    assert (
        evaluate_expressions(
            spark, expected, "BIGINT", seconds_to_days(col("x")), to_epoch_day(col("x"))
        )
        == expected
    )


def test_month_start_crosses_year_boundaries():
    assert month_start(date(2024, 1, 31), -1) == date(2023, 12, 1)
    assert month_start(date(2024, 12, 2), 1) == date(2025, 1, 1)


def test_money_rounds_half_away_from_zero_and_overflows_to_null(spark):
    expected = {
        Decimal("12.505"): (Decimal("12.51"), Decimal("1.52")),
        Decimal("-12.500"): (Decimal("-12.50"), Decimal("-1.52")),
        Decimal("9999999999.995"): (None, Decimal("1212000000.00")),
    }
    assert (
        evaluate_expressions(
            spark,
            expected,
            "DECIMAL(20,3)",
            to_money(col("x")),
            calculate_sales_tax(col("x")),
        )
        == expected
    )
