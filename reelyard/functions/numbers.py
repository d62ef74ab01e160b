"""Helpers for parsing numeric strings and for integer division."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    substring_index,
    when,
)

# The only accepted numeric format: 1 to 18 digits with an optional sign, fractional part and ASCII space padding.
NUMBER_PATTERN = r"\A *[+-]?[0-9]{1,18}(\.[0-9]+)? *\z"


def is_number(column: str) -> Column:
    """Check whether a string matches `NUMBER_PATTERN`, returning null for null input."""
    return col(column).rlike(NUMBER_PATTERN)


def to_int(column: str) -> Column:
    """Parse a string as BIGINT, or null if invalid. Fractions are truncated: " 12", "+12" and "12.9" all give 12."""
    # Fast path: nearly all values are plain digits, which a round-trip cast validates twice as fast as the regex.
    parsed = col(column).try_cast("bigint")
    is_plain_int = (parsed.cast("string") == col(column)) & (octet_length(column) <= 18)
    return when(is_plain_int, parsed).when(
        is_number(column), substring_index(column, ".", 1).try_cast("bigint")
    )


def to_float(column: str) -> Column:
    """Parse a string as the nearest DOUBLE, or null if invalid. Negative zero is normalised to zero."""
    return when(is_number(column), col(column).try_cast("double") + 0.0)


def with_non_null_keys(df: DataFrame, **keys: Column) -> DataFrame:
    """Add the key expressions as columns and drop rows where any key is null.

    Spark would otherwise inline each key's cast into every filter it infers from downstream joins, casting each
    value several times. Computing the keys inside a generator acts as an optimizer barrier and prevents this.
    """
    key_columns = inline(
        array(struct(*(expr.alias(name) for name, expr in keys.items())))
    )
    return df.select(
        key_columns, *(name for name in df.columns if name not in keys)
    ).dropna(subset=list(keys))


def truncating_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward negative infinity. The divisor must be positive."""
    return truncating_divide(dividend - pmod(dividend, lit(divisor)), divisor)
