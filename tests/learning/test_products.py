import random
from datetime import date

from reelyard.learning import products
from tests.support.tables import to_multiset, create_df
from tests.support.work import work_done


def make_clustered_purchases(spark, customer_count):
    """Return order lines, customers and products. Each customer buys 30 of the 40 products in one of ten clusters."""
    rng = random.Random(1)
    order_lines = [
        (customer, customer % 10 * 40 + offset, date(2024, 1, 1))
        for customer in range(customer_count)
        for offset in rng.sample(range(40), 30)
    ]
    return (
        create_df(
            spark, order_lines, "customerid BIGINT, prod_id BIGINT, orderdate DATE"
        ),
        spark.range(customer_count).toDF("customerid"),
        spark.range(400).toDF("prod_id"),
    )


def test_shuffled_rows_per_purchase_are_bounded(spark, as_on_a_cluster, tmp_path):
    tables = make_clustered_purchases(spark, 1000)
    with work_done(spark, tmp_path) as metrics:
        recommendations = products.recommend_products(
            *tables, date(2024, 6, 1)
        ).collect()
    assert to_multiset(
        (row.customerid, row.prod_id // 40) for row in recommendations
    ) == {(customer, customer % 10): 5 for customer in range(1000)}
    assert metrics.shuffled_rows < 15 * 30_000


def test_large_group_and_hot_key_handling_preserves_results(spark, monkeypatch):
    tables = make_clustered_purchases(spark, 40)
    expected = to_multiset(products.recommend_products(*tables, date(2024, 6, 1), k=12))
    monkeypatch.setattr(products, "LISTED_GROUP", 8)
    monkeypatch.setattr(products, "BUYERS_PER_TASK", 3)
    assert (
        to_multiset(
            products.recommend_products(*tables, date(2024, 6, 1), k=12, crowd=7)
        )
        == expected
    )
