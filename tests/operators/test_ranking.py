import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc

from reelyard.operators.ranking import (
    SLICE_COLUMN,
    Ordered,
    pair_with_following_rows,
    add_row_numbers,
    top_k_per_group,
)
from tests.support.tables import to_multiset, create_df, settings

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

SCHEMA = "key INT, turn INT, amount INT"


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(0)
    sizes = {1: 3, 2: 300, 3: 1, 4: 40}
    return [
        [(key, turn, rng.randrange(-5, 9)) for turn in range(size)]
        for key, size in sizes.items()
    ]


def test_running_total_carries_across_slices_of_hot_key(spark, groups):
    ordered = Ordered.of(create_df(spark, sum(groups, []), SCHEMA), ["key"], ["turn"])
    expected = [
        (*row, total)
        for rows in groups
        for row, total in zip(rows, accumulate(row[2] for row in rows))
    ]
    assert ordered.rows.where("key = 2").select(SLICE_COLUMN).distinct().count() >= 6
    assert to_multiset(
        ordered.running(total=col("amount")).select("key", "turn", "amount", "total")
    ) == to_multiset(expected)


def test_row_numbers_are_consecutive(spark, groups):
    rows = sorted(sum(groups, []), key=lambda row: (-row[2], row[0], row[1]))
    result = add_row_numbers(
        create_df(spark, rows, SCHEMA), [desc("amount"), "key", "turn"], "nth"
    )
    assert to_multiset(result) == to_multiset(
        (*row, row_number) for row_number, row in enumerate(rows, 1)
    )


def test_pairs_with_following_rows_across_id_gaps(spark):
    ids = [n * n for n in range(30)]
    pairs = pair_with_following_rows(
        create_df(spark, [(n,) for n in ids], "id INT"), ["id"], [0, 5]
    )
    expected = [(a, offset, b) for offset in (0, 5) for a, b in zip(ids, ids[offset:])]
    assert to_multiset(pairs.select("id", "hops", "next.id")) == to_multiset(expected)


@pytest.mark.parametrize("threshold", ["1000", "1"])
def test_top_k_with_and_without_window_group_limit(spark, groups, threshold):
    expected = [
        (*row, rank)
        for rows in groups
        for rank, row in enumerate(sorted(rows, key=lambda r: (-r[2], r[1]))[:2], 1)
    ]
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        result = top_k_per_group(
            create_df(spark, sum(groups, []), SCHEMA),
            ["key"],
            [desc("amount"), "turn"],
            2,
        )
        assert to_multiset(result) == to_multiset(expected)
