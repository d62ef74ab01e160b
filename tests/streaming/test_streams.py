"""Test that streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

import inspect
import random
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest

from reelyard.definitions import load_job_queries, with_shared_ctes
from reelyard.plans import streams
from reelyard.sources.warehouse import Warehouse
from tests.support.stops import stopped_at_commit
from tests.support.tables import (
    assert_matches_sql,
    count_last_commit_rows,
    write_table,
    write_tables,
)

# Job name -> (streaming source tables, whether each row's first delivery must be in order).
CASES = {
    "stream_purchases": (["purchase_requests"], True),
    "stream_stock_alerts": (["purchase_requests"], True),
    "stream_hourly_demand": (["purchase_requests"], False),
    "stream_monthly_sales": (["store_orderlines"], False),
    "stream_order_completion": (["store_orders", "store_orderlines"], False),
    "stream_character_upserts": (["character_rows"], False),
    "stream_friends_of_friends": (["friendship_rows"], False),
}


def bind_stream_job(spark, name, input_dir, base_dir):
    job = getattr(streams, name)
    static_kwargs = (
        {"input_dir": input_dir}
        if "input_dir" in inspect.signature(job).parameters
        else {}
    )
    return partial(
        job,
        spark,
        inbox_dir=f"{base_dir}/inbox",
        output_dir=f"{base_dir}/out",
        **static_kwargs,
    )


def split_into_three_batches(rows, in_order):
    """Split rows into three batches. For ordered input, later batches also redeliver some earlier rows."""
    rng = random.Random(len(rows))
    rows = (
        sorted(rows, key=lambda row: row[0])
        if in_order
        else rng.sample(rows, len(rows))
    )
    boundaries = [0, len(rows) // 5, len(rows) // 2, len(rows)]
    return [
        rows[start:end] + (rows[:start:4] if in_order else [])
        for start, end in zip(boundaries, boundaries[1:])
    ]


@pytest.mark.parametrize("name", CASES)
def test_result_is_independent_of_batch_boundaries_and_restarts(
    spark, odd_rows, odd_dir, tmp_path, name
):
    tables, in_order = CASES[name]
    run = bind_stream_job(spark, name, odd_dir, tmp_path)
    for batch_id in range(3):
        for table in tables:
            batch = split_into_three_batches(odd_rows[table], in_order)[batch_id]
            write_table(
                tmp_path / "inbox" / table / f"{batch_id}.parquet", table, batch
            )
        if batch_id:
            with stopped_at_commit(after_publishing=batch_id == 1):
                run()
        result = run()
    assert not result.isEmpty()
    assert_matches_sql(result, odd_dir, load_job_queries("streaming")[name])
    if name == "stream_purchases":
        inventory_sql = with_shared_ctes(
            "SELECT * EXCLUDE (units_taken) FROM inventory_after", "store"
        )
        assert_matches_sql(
            Warehouse(spark, tmp_path / "out").read("inventory"), odd_dir, inventory_sql
        )


@pytest.mark.parametrize(
    ("name", "table", "row_of"),
    [
        (
            "stream_purchases",
            "inventory",
            lambda n: (n, datetime(2024, 7, 15), 1, [n], [1]),
        ),
        (
            "stream_stock_alerts",
            "stock_under_demand",
            lambda n: (n, datetime(2024, 7, 15), 1, [n], [1]),
        ),
        (
            "stream_monthly_sales",
            "monthly_sales",
            lambda n: (1, n, n, 1, date(2024, n, 1), 1),
        ),
        (
            "stream_order_completion",
            "order_completion",
            lambda n: (1, n, n, 1, date(2024, n, 1), 1),
        ),
        (
            "stream_character_upserts",
            "live_characters",
            lambda n: (n, "1", f"role {n}", "actor"),
        ),
        (
            "stream_friends_of_friends",
            "two_step_trails",
            lambda n: (n, str(n - 1), str(n)),
        ),
    ],
)
def test_single_row_batch_writes_one_row(spark, tmp_path, name, table, row_of):
    static_dir = write_tables(
        tmp_path / "in",
        store_customers=[(1, 30)],
        store_products=[(n, 1, "t", "a", Decimal("1.00")) for n in range(10)],
        store_inventory=[(n, 50, 0) for n in range(10)],
        episode_rows=[(1, "1")],
        user_rows=[(n, str(n)) for n in range(10)],
    )
    for source in CASES[name][0]:
        (tmp_path / "inbox" / source).mkdir(parents=True)
    for batch_id, batch in enumerate([range(1, 9), [9]]):
        write_table(
            tmp_path / "inbox" / source / f"{batch_id}.parquet",
            source,
            list(map(row_of, batch)),
        )
        bind_stream_job(spark, name, static_dir, tmp_path)()
    assert count_last_commit_rows(tmp_path / "out", table) == 1


@pytest.mark.parametrize("name", CASES)
def test_empty_stream_returns_empty_result(spark, odd_dir, tmp_path, name):
    for table in CASES[name][0]:
        (tmp_path / "inbox" / table).mkdir(parents=True)
    assert bind_stream_job(spark, name, odd_dir, tmp_path)().isEmpty()
