"""Date helpers for day and calendar month arithmetic."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, trunc

from reelyard.functions.numbers import floor_divide, truncating_divide

SECONDS_PER_DAY = 86400


def seconds_to_days(seconds: Column) -> Column:
    """Convert a duration in seconds to whole days, truncating toward zero."""
    return truncating_divide(seconds, SECONDS_PER_DAY)


def to_epoch_day(epoch_seconds: Column) -> Column:
    """Convert a Unix timestamp to UTC days since the epoch. Days before 1970 are negative."""
    return floor_divide(epoch_seconds, SECONDS_PER_DAY)


def truncate_to_month(column: str) -> Column:
    """Truncate a date column to the first day of the month."""
    return trunc(column, "month")


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month containing `day`, shifted by `month_offset` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def is_in_month(column: str, day: date) -> Column:
    """Check whether the date is in the same month as `day`, using a range filter to allow predicate pushdown."""
    return (col(column) >= month_start(day)) & (col(column) < month_start(day, 1))
