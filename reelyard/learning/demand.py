"""One-month-ahead forecasts, trained by predicting each past month from the months before it.

The models see no data from the forecast month or later; that month's actuals are returned only for evaluation.
Months in which the store had no sales are skipped.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, log1p, months_between, sqrt

from reelyard.functions.days import truncate_to_month, month_start
from reelyard.learning.linear import fit_linear_regression, fit_logistic_regression
from reelyard.operators.lineage import materialize

# Window sizes, in months, of the trailing mean features. None covers the full history.
WINDOWS = (1, 3, 6, 12, None)


def forecast_product_demand(
    order_lines: DataFrame, products: DataFrame, month: date
) -> DataFrame:
    """Return each product's forecast and actual units for `month`, along with the previous month's units."""
    history = materialize(
        _build_cumulative_history(
            products.select("prod_id"), order_lines, col("quantity"), month
        )
    )
    # Variance grows with sales volume; without this weight a few best sellers would dominate the fit.
    weight = 1 / (1 + F.abs(_trailing_mean(6)))
    forecast = fit_linear_regression(
        _build_training_snapshots(history),
        list(map(_trailing_mean, WINDOWS)),
        _lagged_monthly_total(0),
        weight,
    )
    return history.select(
        "prod_id",
        _lagged_monthly_total(1).alias("previous_units"),
        greatest(forecast, lit(0.0)).alias("forecast_units"),
        _lagged_monthly_total(0).alias("actual_units"),
    )


def predict_repeat_purchase(
    customers: DataFrame, orders: DataFrame, month: date
) -> DataFrame:
    """Return each customer's predicted probability of ordering in `month`, along with the actual outcome."""
    history = materialize(
        _build_cumulative_history(customers.select("customerid"), orders, lit(1), month)
    )
    features = [
        *(sqrt(log1p(_trailing_mean(window))) for window in WINDOWS),
        _trailing_mean(None) > 0,
    ]
    has_purchased = _lagged_monthly_total(0) > 0
    return history.select(
        "customerid",
        col("so_far")[1].alias("past_orders"),
        fit_logistic_regression(
            _build_training_snapshots(history), features, has_purchased
        ).alias("probability"),
        has_purchased.alias("bought"),
    )


def _build_cumulative_history(
    ids: DataFrame, transactions: DataFrame, amount: Column, month: date
) -> DataFrame:
    """Build each id's `so_far` array: cumulative totals through `month` and each earlier month, then a final zero.

    `back` is the array index of the month to predict.
    """
    months_ago = months_between(
        lit(month_start(month)), truncate_to_month("orderdate")
    ).cast("int")
    transactions = transactions.where(col("orderdate") < month_start(month, 1))
    transactions = transactions.select(
        *ids.columns, months_ago.alias("ago"), amount.alias("amount")
    )
    lags = sorted(
        {0, 1, *(row.ago for row in transactions.select("ago").distinct().collect())}
    )
    sums_sql = ", ".join(f"sum(if(ago >= {lag}, amount, 0))" for lag in lags)
    totals = transactions.groupBy(*ids.columns).agg(
        expr(f"array({sums_sql}, 0L) AS so_far")
    )
    return ids.join(totals, ids.columns, "left").selectExpr(
        *ids.columns,
        f"coalesce(so_far, array_repeat(0L, {len(lags) + 1})) AS so_far",
        "0 AS back",
    )


def _build_training_snapshots(history: DataFrame) -> DataFrame:
    """Explode the history into one point-in-time snapshot per complete month, excluding the earliest."""
    return history.withColumn(
        "back", expr("explode(slice(sequence(1, size(so_far)), 1, size(so_far) - 3))")
    )


def _lagged_monthly_total(lag: int) -> Column:
    return expr(f"so_far[back + {lag}] - so_far[back + {lag + 1}]")


def _trailing_mean(window: int | None) -> Column:
    available_months = "(size(so_far) - back - 2)"
    months = f"least({window}, {available_months})" if window else available_months
    return expr(f"(so_far[back + 1] - so_far[back + 1 + {months}]) / {months}")
