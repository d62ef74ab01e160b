from datetime import date

import pytest

from reelyard.definitions import load_job_queries
from reelyard.plans import purchases, store_reports
from reelyard.sources.folders import ParquetFolder
from reelyard.sources.schemas import SCHEMAS
from reelyard.sources.warehouse import Warehouse
from reelyard.store.baskets import find_bought_together
from reelyard.store.history import reprice_orders
from reelyard.store.replenishment import build_reorder_plan
from tests.support.tables import (
    assert_matches_sql,
    to_multiset,
    connect_duckdb,
    create_df,
    write_tables,
)


def test_reorders_top_two_thirds_of_low_stock_products(spark, tmp_path):
    low_stock = [
        (1, 2, 201),
        (2, 0, 100),
        (3, 1, 100),
        (4, -1, 50),
        (5, 0, 9),
        (6, 0, 8),
        (7, 2, -9),
    ]
    other_stock = [(8, 1, 4), (9, -5, 2), (10, -3, 3)]
    folder = write_tables(tmp_path / "in", store_inventory=low_stock + other_stock)
    plan = purchases.replenish_inventory(spark, folder, tmp_path / "out")
    assert to_multiset(plan.select("prod_id", "quan_reordered")) == to_multiset(
        [(1, 305), (2, 150), (3, 121), (4, 59)]
    )
    warehouse = Warehouse(spark, tmp_path / "out")
    restocked = [(1, 307, 201), (2, 150, 100), (3, 122, 100), (4, 58, 50)]
    assert to_multiset(warehouse.read("inventory")) == to_multiset(
        restocked + low_stock[4:] + other_stock
    )
    assert to_multiset(warehouse.read("inventory_without_ratio")) == to_multiset(
        [(10, -3, 3)]
    )


def test_reorder_plan_is_empty_with_only_two_low_stock_products(spark):
    assert build_reorder_plan(
        create_df(spark, [(1, 0, 9), (2, 0, 8)], SCHEMAS["store_inventory"]),
        date(2024, 7, 15),
    ).isEmpty()


def test_repricing_long_orders_matches_sql(spark, odd_dir):
    tables = ParquetFolder(spark, odd_dir)
    result = reprice_orders(
        tables["store_orderlines"], tables["store_products"], tables["store_orders"], 4
    )
    assert_matches_sql(result, odd_dir, load_job_queries()["reprice_order_history"])


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_approx_buyer_counts_are_within_tolerance(spark, request, tables):
    folder = request.getfixturevalue(tables)
    exact = connect_duckdb(folder).sql("""
        WITH lines AS (
            SELECT *, date_trunc('month', orderdate)::DATE AS month
            FROM store_orderlines JOIN store_products USING (prod_id)
        )
        SELECT category, m.month, sum(quantity) FILTER (l.month = m.month),
               count(DISTINCT customerid) FILTER (l.month = m.month), count(DISTINCT customerid)
        FROM (SELECT DISTINCT category, month FROM lines) m JOIN lines l USING (category)
        WHERE l.month <= m.month GROUP BY ALL ORDER BY ALL
        """)
    estimates = sorted(store_reports.approx_category_buyers(spark, folder).collect())
    for estimate, expected in zip(estimates, exact.fetchall(), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.04)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_spend_percentiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    exact = connect_duckdb(folder).sql("""
        SELECT CASE WHEN age > 50 THEN 'over_50' WHEN age <= 50 THEN 'up_to_50' ELSE 'unknown' END,
               list(spend ORDER BY spend)
        FROM (SELECT customerid, sum(totalamount) AS spend FROM store_orders GROUP BY ALL)
        JOIN store_customers USING (customerid) GROUP BY ALL
        """)
    spends = dict(exact.fetchall())
    estimates = store_reports.approx_spend_thresholds(spark, folder).collect()
    assert len(estimates) == 5 * len(spends)
    for group, percentile, size, spend in estimates:
        assert size == len(spends[group])
        ranks = [rank for rank, value in enumerate(spends[group], 1) if value == spend]
        assert (
            min(abs(rank - size * percentile / 100) for rank in ranks)
            <= 1 + size / 1000
        )


@pytest.mark.parametrize("crowd", [0, 4])
def test_skew_handling_for_large_baskets_matches_sql(spark, odd_dir, crowd):
    tables = ParquetFolder(spark, odd_dir)
    result = find_bought_together(
        tables["store_orderlines"], tables["store_products"], crowd=crowd
    )
    assert_matches_sql(result, odd_dir, load_job_queries()["products_bought_together"])


def test_orders_containing_all_products_do_not_cause_join_explosion(spark):
    products = spark.range(50_000).toDF("prod_id")
    result = find_bought_together(
        products.selectExpr("prod_id", "explode(array(1L, 2L)) AS orderid"),
        products,
        k=1,
    )
    assert to_multiset(
        result.groupBy("other_id", "shared_orders").count()
    ) == to_multiset([(0, 2, 49_999), (1, 2, 1)])
