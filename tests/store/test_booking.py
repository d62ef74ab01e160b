"""Test purchase booking against hand-calculated results and check the warehouse tables it writes."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from reelyard.plans import purchases
from reelyard.sources.folders import ParquetFolder
from reelyard.sources.schemas import STORE_SCHEMAS
from reelyard.sources.warehouse import Warehouse
from reelyard.store.booking import Store, book
from reelyard.store.cohorts import DiscountPolicy
from reelyard.store.ledger import DayClosedError
from reelyard.store.serial import book_serially
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.one_by_one import book_sequentially
from tests.support.stops import stopped_at_commit
from tests.support.tables import to_multiset, count_last_commit_rows, write_tables

RUN_DAY = date(2024, 7, 15)
NEWCOMER, SENIOR, REGULAR = 1, 2, 3
CHEAP, UNCOUNTED, SLOW = 10, 11, 12


def write_small_store(folder, *requests):
    order_date = date(2024, 6, 3)
    amount = Decimal("1.00")
    return write_tables(
        folder,
        store_customers=[(NEWCOMER, 30), (SENIOR, 51), (REGULAR, 50)],
        store_products=[
            (CHEAP, 1, "t", "a", Decimal("9.99")),
            (UNCOUNTED, 1, "t", "a", Decimal("5.01")),
            (SLOW, 2, "t", "a", Decimal("20.00")),
        ],
        store_inventory=[(CHEAP, 10, 100), (SLOW, 5, 1)],
        store_orders=[
            (100, order_date, SENIOR, amount, amount, amount),
            (101, order_date, REGULAR, amount, amount, amount),
        ],
        store_orderlines=[
            (1, 100, CHEAP, 1, order_date, SENIOR),
            (1, 101, CHEAP, 1, order_date, REGULAR),
        ],
        purchase_requests=[
            (seq, datetime(2024, 7, 15), *rest) for seq, *rest in requests
        ],
    )


def format_amounts(outcomes):
    rows = outcomes.orderBy("request_seq").collect()
    return [
        " ".join(
            map(str, (row.tier or row.status, row.netamount, row.tax, row.totalamount))
        )
        for row in rows
    ]


def snapshot_warehouse(spark, folder):
    warehouse = Warehouse(spark, folder)
    return {name: to_multiset(warehouse.read(name)) for name in warehouse.table_names}


def test_purchase_batch_with_current_rules(spark, tmp_path):
    folder = write_small_store(
        tmp_path / "in",
        (1, NEWCOMER, [CHEAP, CHEAP], [6, 6]),
        (2, NEWCOMER, [CHEAP, UNCOUNTED], [2, 3]),
        (2, NEWCOMER, [CHEAP, UNCOUNTED], [2, 3]),
        (3, NEWCOMER, [CHEAP], [1]),
        (4, SENIOR, [SLOW, CHEAP], [1, 1]),
        (5, REGULAR, [UNCOUNTED], [1_900_000_000]),
        (6, REGULAR, [404], [1]),
    )
    assert format_amounts(
        purchases.purchase_batch(spark, folder, tmp_path / "out")
    ) == [
        "out_of_stock None None None",
        "first 65.97 8.00 73.97",
        "regular 9.99 1.21 11.20",
        "best 25.99 3.15 29.14",
        "regular None None None",
        "unknown_product None None None",
    ]
    snapshot = snapshot_warehouse(spark, tmp_path / "out")
    assert snapshot["inventory"] == to_multiset([(CHEAP, 6, 104), (SLOW, 4, 2)])
    assert {row[:2] for row in snapshot["orders"]} == {
        (orderid, RUN_DAY) for orderid in (102, 103, 104, 105)
    }
    assert [row[0] for row in snapshot["overflowed_orders"]] == [105]
    assert {(row[0], row[-1]) for row in snapshot["refused_requests"]} == {
        (1, "out_of_stock"),
        (6, "unknown_product"),
    }
    assert snapshot["order_lines"].total() == snapshot["customer_history"].total() == 6


def test_purchase_batch_with_flat_rules(spark, tmp_path):
    folder = write_small_store(
        tmp_path / "in",
        (1, NEWCOMER, [CHEAP, UNCOUNTED, CHEAP], [20, 3, 1]),
        (2, SENIOR, [404], [1]),
    )
    outcomes = purchases.purchase_batch_flat(spark, folder, tmp_path / "out")
    assert format_amounts(outcomes) == [
        "first 23.49 2.85 26.34",
        "ignored None None None",
    ]
    snapshot = snapshot_warehouse(spark, tmp_path / "out")
    assert (CHEAP, -11, 121) in snapshot["inventory"]
    assert not snapshot["refused_requests"] and len(snapshot["request_outcomes"]) == 1
    assert to_multiset(
        purchases.purchase_batch_flat(spark, folder, tmp_path / "out")
    ) == to_multiset(outcomes)
    assert snapshot_warehouse(spark, tmp_path / "out") == snapshot


def test_order_ids_stay_in_range_for_extreme_request_seqs(spark, tmp_path):
    folder = write_small_store(
        tmp_path, *((seq, REGULAR, [SLOW], [1]) for seq in (-(2**63), 0, 2**63 - 1))
    )
    outcomes = purchases.purchase_batch(spark, folder).orderBy("request_seq").collect()
    assert [row.orderid for row in outcomes] == [102, 103, 104]


def test_incremental_batch_resumes_from_committed_state(spark, tmp_path):
    first_request = (1, NEWCOMER, [CHEAP], [6])
    purchases.purchase_batch(
        spark, write_small_store(tmp_path / "a", first_request), tmp_path / "out"
    )
    second_dir = write_small_store(
        tmp_path / "b",
        first_request,
        (2, NEWCOMER, [CHEAP], [6]),
        (3, NEWCOMER, [CHEAP], [4]),
    )
    outcomes = purchases.purchase_batch(spark, second_dir, tmp_path / "out").select(
        "request_seq", "orderid", "tier"
    )
    assert to_multiset(outcomes) == to_multiset(
        [(1, 102, "first"), (2, None, None), (3, 103, "regular")]
    )
    assert count_last_commit_rows(tmp_path / "out", "inventory") == 1


def test_closed_day_rejects_late_requests_and_preserves_summary(spark, tmp_path):
    on_time = (1, REGULAR, [CHEAP], [2])
    late = (2, REGULAR, [CHEAP], [3])
    first_dir = write_small_store(tmp_path / "a", on_time)
    second_dir = write_small_store(tmp_path / "b", on_time, late)
    summary = to_multiset([(CHEAP, 10, 2, 0, 8, 102), (SLOW, 5, 0, 0, 5, 1)])
    assert (
        to_multiset(purchases.close_store_day(spark, first_dir, tmp_path / "out"))
        == summary
    )
    with pytest.raises(DayClosedError):
        purchases.close_store_day(spark, second_dir, tmp_path / "out")
    next_day = purchases.close_store_day(
        spark, second_dir, tmp_path / "out", date(2024, 7, 16)
    )
    assert (CHEAP, 8, 3, 0, 5, 105) in to_multiset(next_day)
    assert (
        to_multiset(purchases.close_store_day(spark, first_dir, tmp_path / "out"))
        == summary
    )


def test_validation_stores_rejected_requests_with_all_columns(spark, tmp_path):
    folder = write_small_store(
        tmp_path / "in", (1, REGULAR, [CHEAP], [1]), (2, REGULAR, [CHEAP, 404], [1, 2])
    )
    purchases.validate_purchase_requests(spark, folder, tmp_path / "out")
    rejected_row = (
        2,
        datetime(2024, 7, 15),
        REGULAR,
        [CHEAP, 404],
        [1, 2],
        "unknown_product",
    )
    assert snapshot_warehouse(spark, tmp_path / "out") == {
        "refused_requests": to_multiset([rejected_row])
    }


def test_low_stock_ranking_stores_rows_with_undefined_ratio(spark, tmp_path):
    folder = write_tables(tmp_path / "in", store_inventory=[(1, 1, 99), (2, -3, 3)])
    purchases.low_stock_ranked(spark, folder, tmp_path / "out")
    assert snapshot_warehouse(spark, tmp_path / "out") == {
        "inventory_without_ratio": to_multiset([(2, -3, 3)])
    }


@pytest.mark.parametrize(
    ("job", "commit"),
    [
        (purchases.purchase_batch, 1),
        (purchases.replenish_inventory, 1),
        (purchases.inventory_after_purchases, 1),
        (purchases.close_store_day, 2),
    ],
)
def test_reruns_after_interrupted_commit_are_idempotent(
    spark, odd_dir, tmp_path, job, commit
):
    expected = to_multiset(job(spark, odd_dir, tmp_path / "clean"))
    with stopped_at_commit(commit):
        job(spark, odd_dir, tmp_path / "stopped")
    for _ in range(2):
        assert to_multiset(job(spark, odd_dir, tmp_path / "stopped")) == expected
    assert snapshot_warehouse(spark, tmp_path / "stopped") == snapshot_warehouse(
        spark, tmp_path / "clean"
    )


@pytest.mark.parametrize("seed", [2, 3])
def test_serial_booking_matches_sequential_reference(spark, tmp_path, seed):
    tables = generate_edge_case_tables(seed)
    policy = replace(
        DiscountPolicy(), discount_list_length=9, top_spenders=5, top_products=4
    )
    folder = ParquetFolder(spark, write_tables(tmp_path, **tables))
    columns = ("request_seq", "status", "tier", "netamount", "tax", "totalamount")
    serial_result, batch_result = (
        to_multiset(
            book_fn(
                folder["purchase_requests"], Store.of(folder), RUN_DAY, policy=policy
            ).select(*columns)
        )
        for book_fn in (book_serially, book)
    )
    assert serial_result == to_multiset(book_sequentially(tables, policy))
    assert serial_result != batch_result


def test_serial_booking_matches_reference_on_sample_data(spark, sample_dir):
    folder = ParquetFolder(spark, sample_dir)
    tables = {
        name: [tuple(row) for row in folder[name].collect()] for name in STORE_SCHEMAS
    }
    outcomes = purchases.purchase_batch_serial(spark, sample_dir).drop(
        "customerid", "orderid"
    )
    assert to_multiset(outcomes) == to_multiset(
        book_sequentially(tables, DiscountPolicy())
    )
