"""Tests that each model beats a simple baseline on held-out data and is free of data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import islice

import numpy
import pytest

from reelyard.definitions import with_shared_ctes
from reelyard.learning.friendships import predict_friendships
from reelyard.plans import predictions
from tests.support.tables import to_multiset, connect_duckdb, write_tables

JUNE = date(2024, 6, 1)


def purchases_by_customer(folder, condition):
    query = f"""
        SELECT customerid, list(prod_id)
        FROM store_orderlines JOIN store_customers USING (customerid) JOIN store_products USING (prod_id)
        WHERE {condition} GROUP BY ALL
    """
    return {
        customer: set(products)
        for customer, products in connect_duckdb(folder).sql(query).fetchall()
    }


def group_by_first_column(df):
    items_by_key = defaultdict(list)
    for key, rank, item in sorted(df.collect()):
        items_by_key[key].append(item)
        assert rank == len(items_by_key[key]) == len(set(items_by_key[key]))
    return items_by_key


def test_demand_forecast_beats_previous_month_baseline(spark, sample_dir):
    pdf = predictions.forecast_product_demand(spark, sample_dir).toPandas()
    sales_sql = """
        SELECT prod_id, coalesce(sum(quantity) FILTER (strftime(orderdate, '%Y-%m') = '2024-05'), 0),
               coalesce(sum(quantity) FILTER (strftime(orderdate, '%Y-%m') = '2024-06'), 0)
        FROM store_products LEFT JOIN store_orderlines USING (prod_id) GROUP BY ALL
    """
    assert to_multiset(
        pdf.drop(columns="forecast_units").values.tolist()
    ) == to_multiset(connect_duckdb(sample_dir).sql(sales_sql).fetchall())
    assert (pdf.forecast_units >= 0).all()
    mae = (
        pdf[["forecast_units", "previous_units"]]
        .sub(pdf.actual_units, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_units <= 0.95 * mae.previous_units


def test_repeat_purchase_model_meets_auc_threshold(spark, sample_dir):
    pdf = predictions.predict_repeat_purchase(spark, sample_dir).toPandas()
    orders_sql = """
        SELECT customerid, count(*) FILTER (orderdate < '2024-06-01'),
               count(*) FILTER (strftime(orderdate, '%Y-%m') = '2024-06') > 0
        FROM store_customers LEFT JOIN store_orders USING (customerid) GROUP BY ALL
    """
    assert to_multiset(pdf.drop(columns="probability").values.tolist()) == to_multiset(
        connect_duckdb(sample_dir).sql(orders_sql).fetchall()
    )
    assert pdf.probability.between(0, 1).all()
    positive_count = pdf.bought.sum()
    negative_count = (~pdf.bought).sum()
    area_under_curve = (
        pdf.probability.rank()[pdf.bought].mean() - (positive_count + 1) / 2
    ) / negative_count
    assert area_under_curve >= 0.70


def test_product_recommendations_beat_popularity_baseline(spark, sample_dir):
    history, holdout = (
        purchases_by_customer(sample_dir, f"orderdate {operator} '{JUNE}'")
        for operator in ("<", ">=")
    )
    recommendations = group_by_first_column(
        predictions.recommend_products(spark, sample_dir)
    )
    assert recommendations.keys() == history.keys()
    assert all(
        len(set(recommendations[customer]) - owned) == 5
        for customer, owned in history.items()
    )
    buyer_counts = Counter(product for owned in history.values() for product in owned)
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        customer: list(islice((p for p in popular if p not in owned), 5))
        for customer, owned in history.items()
    }

    def count_hits(recommended):
        return sum(
            not holdout.get(customer, set()).isdisjoint(recommended[customer])
            for customer in history
        )

    assert count_hits(recommendations) >= 1.5 * count_hits(baseline)


def test_co_purchases_count_regardless_of_time_gap(spark, odd_rows, tmp_path):
    histories = {
        1: [1],
        **{customer: [1, *range(10, 30), 2] for customer in range(2, 22)},
    }
    histories |= {customer: range(10, 30) for customer in range(22, 40)}
    order_lines = [
        (
            1,
            100 * index + customer,
            product,
            1,
            date(2022 + index // 12, 1 + index % 12, 1),
            customer,
        )
        for customer, products in histories.items()
        for index, product in enumerate(products)
    ]
    folder = write_tables(tmp_path, **odd_rows | {"store_orderlines": order_lines})
    assert (
        group_by_first_column(predictions.recommend_products(spark, folder))[1][0] == 2
    )


def test_twenty_month_old_sale_affects_demand_and_repeat_purchase_forecasts(
    spark, odd_rows, tmp_path
):
    def forecast_with_old_sale(key):
        order_date = date(2022, 10, 1)
        zero = Decimal("0.00")
        old_sale = {
            "store_orderlines": (1, 1, key, 9, order_date, key),
            "store_orders": (1, order_date, key, zero, zero, zero),
        }
        folder = write_tables(
            tmp_path / str(key),
            **odd_rows | {name: [*odd_rows[name], old_sale[name]] for name in old_sale},
        )
        demand = (
            predictions.forecast_product_demand(spark, folder)
            .where("prod_id = 1")
            .first()
        )
        repeat_purchase = (
            predictions.predict_repeat_purchase(spark, folder)
            .where("customerid = 1")
            .first()
        )
        return demand.forecast_units, repeat_purchase.probability

    assert all(
        with_sale != without_sale
        for with_sale, without_sale in zip(
            forecast_with_old_sale(1), forecast_with_old_sale(2)
        )
    )


def test_recommends_all_unpurchased_products_when_fewer_than_k_remain(
    spark, odd_rows, tmp_path
):
    products = odd_rows["store_products"]
    order_lines = [
        (n, 1, product[0], 1, date(2024, 1, 1), 1)
        for n, product in enumerate(products[:-3])
    ]
    folder = write_tables(
        tmp_path,
        store_customers=[(1, 30)],
        store_products=products,
        store_orderlines=order_lines,
    )
    assert group_by_first_column(predictions.recommend_products(spark, folder)) == {
        1: [p[0] for p in products[-3:]]
    }


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (predictions.forecast_product_demand, "actual_units"),
        (predictions.predict_repeat_purchase, "bought"),
        (predictions.recommend_products, ""),
    ],
)
def test_future_sales_do_not_leak_into_predictions(
    spark, odd_rows, odd_dir, tmp_path, job, outcome
):
    pre_cutoff_rows = {
        "store_orders": [row for row in odd_rows["store_orders"] if row[1] < JUNE],
        "store_orderlines": [
            row for row in odd_rows["store_orderlines"] if row[4] < JUNE
        ],
    }
    pre_cutoff_dir = write_tables(tmp_path, **odd_rows | pre_cutoff_rows)
    assert to_multiset(job(spark, odd_dir).drop(outcome)) == to_multiset(
        job(spark, pre_cutoff_dir).drop(outcome)
    )


def test_audience_estimates_beat_mean_baseline(spark, sample_dir):
    pdf = predictions.estimate_missing_viewers(spark, sample_dir).toPandas()
    episodes_pdf = (
        connect_duckdb(sample_dir).sql(with_shared_ctes("FROM episodes", "graph")).df()
    )
    is_training = episodes_pdf.viewers.notna() & (episodes_pdf.episode_id % 5 != 0)
    assert sorted(pdf.episode_id) == sorted(episodes_pdf.episode_id[~is_training])
    assert (pdf.estimate >= 0).all() and (
        (pdf.split == "missing") == pdf.viewers.isna()
    ).all()
    test_pdf = pdf[pdf.split == "test"]
    training_mean = episodes_pdf.viewers[is_training].mean()
    assert numpy.linalg.norm(
        test_pdf.viewers - test_pdf.estimate
    ) <= 0.5 * numpy.linalg.norm(test_pdf.viewers - training_mean)


def test_held_out_audiences_do_not_leak_into_estimates(spark, tmp_path):
    def compute_estimates(held_out_viewers):
        rows = [
            (
                n,
                str(n),
                "t",
                held_out_viewers if n % 5 == 0 else str(n % 7),
                None,
                None,
                str(n % 4),
                str(n // 4),
            )
            for n in range(30)
        ]
        folder = write_tables(tmp_path / held_out_viewers, episode_rows=rows)
        return to_multiset(
            predictions.estimate_missing_viewers(spark, folder).select(
                "episode_id", "estimate"
            )
        )

    assert compute_estimates("1") == compute_estimates("900")


def test_audience_estimates_are_null_without_training_data(spark, tmp_path):
    folder = write_tables(
        tmp_path, episode_rows=[(1, "5", "t", "2.5"), (2, "6", "t", "n/a")]
    )
    expected = [(5, "test", 2.5, None), (6, "missing", None, None)]
    assert to_multiset(
        predictions.estimate_missing_viewers(spark, folder)
    ) == to_multiset(expected)


def test_link_prediction_recovers_held_out_friendships(spark, sample_dir):
    query = with_shared_ctes(
        "SELECT src, dst FROM friendships WHERE src <> dst", "graph"
    )
    pairs = connect_duckdb(sample_dir).sql(query).fetchall()
    held_out = {pair for pair in pairs if sum(pair) % 5 == 0}
    suggestions = group_by_first_column(
        predictions.predict_friendships(spark, sample_dir)
    )
    suggested_pairs = {
        (user, candidate)
        for user, candidates in suggestions.items()
        for candidate in candidates
    }
    assert all(
        len(candidates) <= 4 and user not in candidates
        for user, candidates in suggestions.items()
    )
    assert suggested_pairs.isdisjoint(set(pairs) - held_out)
    assert len(suggested_pairs & held_out) >= 0.07 * len(held_out)
    assert suggested_pairs & {(dst, src) for src, dst in set(pairs) - held_out}


def test_fully_connected_hub_does_not_cause_join_explosion(spark):
    profile_exprs = (
        "'N' AS nationality",
        "30 AS age",
        "1 AS topico_fav",
        "1 AS ep_fav",
    )
    users_df = spark.range(30_000).selectExpr("id AS user_id", *profile_exprs)
    edges_df = spark.range(2, 30_000).selectExpr(
        "stack(3, id, 0L, 0L, id, id, id - 1) AS (src, dst)"
    )
    suggestions = group_by_first_column(
        predict_friendships(users_df, edges_df, training_users=2000)
    )
    assert {len(candidates) for user, candidates in suggestions.items() if user} == {
        4
    } and suggestions[0] == [1]


def test_suggestions_do_not_depend_on_hub_threshold(spark):
    rng, ids = random.Random(0), range(240)
    profiles = [
        (n, "ABC"[n % 3], rng.choice([20, 20, 35, None]), n % 4, rng.choice([1, 1, 9]))
        for n in ids
    ]
    pairs = {(n, (n + 12 * rng.randrange(1, 20)) % 240) for n in ids for _ in range(2)}
    pairs |= {
        pair
        for hub in (0, 1)
        for n in ids
        for pair in ((hub, n), (n, hub))
        if rng.random() < 0.7 - hub / 2
    }
    users_df = spark.createDataFrame(
        profiles,
        "user_id LONG, nationality STRING, age LONG, topico_fav LONG, ep_fav LONG",
    )
    edges_df = spark.createDataFrame(sorted(pairs), "src LONG, dst LONG")
    assert to_multiset(predict_friendships(users_df, edges_df, crowd=4)) == to_multiset(
        predict_friendships(users_df, edges_df, crowd=len(ids))
    )


def test_held_out_friendships_do_not_leak_into_suggestions(
    spark, odd_rows, odd_dir, tmp_path
):
    training_edges_sql = "SELECT edge, src::VARCHAR, dst::VARCHAR FROM friendships WHERE (src + dst) % 5 <> 0"
    rows = (
        connect_duckdb(odd_dir)
        .sql(with_shared_ctes(training_edges_sql, "graph"))
        .fetchall()
    )
    training_dir = write_tables(
        tmp_path, user_rows=odd_rows["user_rows"], friendship_rows=rows
    )
    suggestions = to_multiset(predictions.predict_friendships(spark, odd_dir))
    assert (
        to_multiset(predictions.predict_friendships(spark, training_dir)) == suggestions
    )


def test_two_viewer_profiles_form_two_segments_with_separate_recommendations(
    spark, tmp_path
):
    rng = random.Random(0)
    young_profile = ("N", "mixer", "single", "no", "20", "bold", "studying", "1")
    older_profile = ("M", "host", "married", "yes", "60", "calm", "retired", "2")
    users = [
        (
            (n, str(n), *young_profile, rng.choice("123"), "7")
            if n < 30
            else (n, str(n), *older_profile, rng.choice("456"), "8")
        )
        for n in range(50)
    ]
    episodes = [
        (n, str(n), "t", "5.0", None, None, "1", "1" if n < 4 else "9")
        for n in range(1, 7)
    ]
    folder = write_tables(
        tmp_path,
        user_rows=users,
        episode_rows=episodes,
        topic_rows=[(1, "7", "Parties")],
    )
    rows = (
        predictions.viewer_segments(spark, folder, segment_count=2)
        .orderBy("user_id")
        .collect()
    )
    assert [row[1:5] for row in rows] == [(1, 30, 7, "Parties")] * 30 + [
        (2, 20, 8, None)
    ] * 20
    for row, user in zip(rows, users):
        assert set(row.recommended_episode_ids) == (
            {1, 2, 3} if row.segment == 1 else {4, 5, 6}
        ) - {int(user[-2])}


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_every_user_gets_one_segment(spark, request, tables):
    folder = request.getfixturevalue(tables)
    users = (
        connect_duckdb(folder)
        .sql(with_shared_ctes("SELECT user_id FROM users", "graph"))
        .fetchall()
    )
    assert to_multiset(
        predictions.viewer_segments(spark, folder).select("user_id")
    ) == to_multiset(users)


@pytest.mark.parametrize("nationalities", ["A", "AAAA", "AABBBC"])
def test_segment_count_is_capped_by_distinct_profiles(spark, tmp_path, nationalities):
    folder = write_tables(
        tmp_path,
        user_rows=[
            (n, str(n), nationality) for n, nationality in enumerate(nationalities)
        ],
    )
    segments = [
        row.segment for row in predictions.viewer_segments(spark, folder).collect()
    ]
    assert sorted(Counter(segments).values()) == sorted(Counter(nationalities).values())


def test_viewers_differing_only_by_topic_get_separate_segments(spark, tmp_path):
    users = [(n, str(n), *[None] * 9, str(n % 100)) for n in range(200)]
    rows = predictions.viewer_segments(
        spark, write_tables(tmp_path, user_rows=users), segment_count=200
    ).collect()
    assert {row.segment_size for row in rows} == {2}
