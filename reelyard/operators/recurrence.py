"""Evaluate the recurrence x = (x + addend) * multiplier over groups of any size, checking for overflow at every step.

A segment of consecutive steps is an affine function on the interval of inputs that do not overflow. It is represented
by four bounded integers: the interval (`low`, `high`), the `value` at `low` and the `slope`. Composing two segments
yields another segment, so a large group is tree-reduced in chunks and no task ever holds more than one chunk of it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    nullifzero,
    sort_array,
    struct,
    try_add,
    try_multiply,
    try_subtract,
    when,
)

from reelyard.functions.numbers import floor_divide
from reelyard.operators.ranking import Ordered


def evaluate_recurrence(
    steps: DataFrame, key_col: str, order_col: str, limit: int, chunk: int
) -> DataFrame:
    """Apply each key's steps (addend, multiplier) in order, starting from 0, and return the final `value`.

    The result is null if the absolute value exceeds `limit` at any step. `limit` and the addends must stay below
    10^15, and the multipliers below 2^32.
    """
    ordered = Ordered.of(steps, [key_col], [order_col])
    segments = ordered.running(position=lit(1)).select(
        key_col,
        (col("position") - 1).alias("position"),
        _single_step_segment(limit).alias("run"),
    )
    steps_per_segment = 1
    while steps_per_segment < ordered.row_count:
        sorted_segments = sort_array(collect_list(struct("position", "run")))["run"]
        identity = _make_segment(lit(-limit), lit(limit), lit(-limit), lit(1))
        segments = (
            segments.groupBy(
                key_col, floor_divide(col("position"), chunk).alias("chunk")
            )
            .agg(aggregate(sorted_segments, identity, _compose_segments).alias("run"))
            .withColumnRenamed("chunk", "position")
        )
        steps_per_segment *= chunk
    segment = col("run")
    return segments.select(
        key_col,
        when(
            lit(0).between(segment["low"], segment["high"]),
            _evaluate_segment(segment, lit(0)),
        ).alias("value"),
    )


def _make_segment(low: Column, high: Column, value: Column, slope: Column) -> Column:
    """Build a segment, or null for an empty interval. A single point needs no slope, so 0 keeps it bounded."""
    fields = {
        "low": low,
        "high": high,
        "value": value,
        "slope": when(low < high, slope).otherwise(0),
    }
    return when(
        low <= high,
        struct(*(field.cast("bigint").alias(name) for name, field in fields.items())),
    )


def _evaluate_segment(segment: Column, x: Column) -> Column:
    """Evaluate the segment at `x`, which must lie within its interval."""
    return try_add(
        segment["value"],
        try_multiply(segment["slope"], try_subtract(x, segment["low"])),
    )


def _single_step_segment(limit: int) -> Column:
    addend = col("addend").cast("bigint")
    multiplier = col("multiplier").cast("bigint")
    max_abs_sum = coalesce(
        floor_divide(lit(limit), nullifzero(F.abs(multiplier))), F.abs(addend) + limit
    )
    low = greatest(-addend - max_abs_sum, lit(-limit))
    high = least(-addend + max_abs_sum, lit(limit))
    return _make_segment(low, high, try_multiply(low + addend, multiplier), multiplier)


def _compose_segments(first: Column, second: Column) -> Column:
    """Return the segment that applies `first` and then `second`."""
    # Bounds on how far the output of `first` must shift, in the direction of its slope, to be valid input to `second`.
    is_non_decreasing = first["slope"] >= 0
    min_shift = when(is_non_decreasing, second["low"] - first["value"]).otherwise(
        first["value"] - second["high"]
    )
    max_shift = when(is_non_decreasing, second["high"] - first["value"]).otherwise(
        first["value"] - second["low"]
    )
    abs_slope = nullifzero(F.abs(first["slope"]))
    low = greatest(first["low"], first["low"] - floor_divide(-min_shift, abs_slope))
    high = least(first["high"], first["low"] + floor_divide(max_shift, abs_slope))
    is_feasible = (max_shift >= 0) & (abs_slope.isNotNull() | (min_shift <= 0))
    return when(
        is_feasible,
        _make_segment(
            low,
            high,
            _evaluate_segment(second, _evaluate_segment(first, low)),
            try_multiply(first["slope"], second["slope"]),
        ),
    )
