from collections import Counter
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from reelyard.plans.store_reports import backtest_reorder_rule
from reelyard.sources.warehouse import Warehouse
from tests.support.tables import to_multiset

DAY = timedelta(days=1)


def compute_reorder_quantities(stock, sales):
    total_units = {product: stock[product] + sales[product] for product in stock}
    low_stock = sorted(
        (-sales[p], p)
        for p in stock
        if total_units[p] and Fraction(stock[p], total_units[p]) < Fraction(1, 5)
    )
    factors = [Decimal("1.5")] * (len(low_stock) // 3) + [Decimal("1.2")] * (
        len(low_stock) // 3
    )
    return {
        p: int((total_units[p] * factor).quantize(1, ROUND_HALF_UP))
        for (_, p), factor in zip(low_stock, factors)
    }


def reference_backtest(order_lines, inventory):
    stock, sales = ({row[0]: row[column] for row in inventory} for column in (1, 2))
    demand = Counter()
    units_sold = Counter()
    lost_sales = Counter()
    deliveries = {}
    monthly_rows = []
    reorders = []
    for _, _, product, quantity, day, _ in order_lines:
        if quantity >= 1 and product in stock:
            demand[day, product] += quantity
    active_months = {day.replace(day=1) for day, _ in demand}
    day = min(active_months)
    while (month := day.replace(day=1)) <= max(active_months):
        for product in stock:
            stock[product] += deliveries.get(day, {}).get(product, 0)
            units = max(min(demand[day, product], stock[product]), 0)
            stock[product], sales[product] = (
                stock[product] - units,
                sales[product] + units,
            )
            units_sold[month, product] += units
            lost_sales[month, product] += demand[day, product] - units
        if (day + DAY).day == 1 and month in active_months:
            plan = deliveries[day + 7 * DAY] = compute_reorder_quantities(stock, sales)
            monthly_rows += [
                (
                    month,
                    p,
                    units_sold[month, p],
                    lost_sales[month, p],
                    stock[p],
                    plan.get(p, 0),
                )
                for p in stock
            ]
            reorders += [
                (product, units, day - DAY, day, day + 7 * DAY)
                for product, units in plan.items()
            ]
        day += DAY
    return monthly_rows, reorders


def test_backtest_matches_daily_simulation(spark, odd_rows, odd_dir, tmp_path):
    monthly_rows, reorders = reference_backtest(
        odd_rows["store_orderlines"], odd_rows["store_inventory"]
    )
    assert to_multiset(backtest_reorder_rule(spark, odd_dir, tmp_path)) == to_multiset(
        monthly_rows
    )
    warehouse = Warehouse(spark, tmp_path)
    assert reorders and warehouse.table_names == ["backtest_reorders"]
    columns = (
        "prod_id",
        "quan_reordered",
        "date_low",
        "date_reordered",
        "date_expected",
    )
    assert to_multiset(
        warehouse.read("backtest_reorders").select(*columns)
    ) == to_multiset(reorders)
