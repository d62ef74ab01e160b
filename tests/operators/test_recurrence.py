import random

import pytest

from reelyard.operators.recurrence import evaluate_recurrence
from tests.support.tables import create_df


def evaluate_sequentially(steps, limit):
    value = 0
    for addend, multiplier in steps:
        value = (value + addend) * multiplier
        if abs(value) > limit:
            return None
    return value


@pytest.mark.parametrize(
    ("limit", "addends", "multipliers"),
    [
        (40, range(-9, 10), [1, 1, 1, -1, 0, 2, -3, 50]),
        (
            10**12 - 1,
            [0, 0, 1, -1, 999, 10**12 - 1, 1 - 10**12],
            [1, 1, 1, -1, 0, 7, 2**31 - 1, -(2**31)],
        ),
    ],
)
def test_chunked_evaluation_matches_sequential(
    spark, as_on_a_cluster, limit, addends, multipliers
):
    rng = random.Random(limit)
    groups = [
        [
            (rng.choice(addends), rng.choice(multipliers))
            for _ in range(rng.randint(1, 14))
        ]
        for _ in range(1500)
    ]
    rows = [
        (key, 10**15 * index, *step)
        for key, steps in enumerate(groups)
        for index, step in enumerate(steps)
    ]
    steps_df = create_df(
        spark, rows, "key INT, nth BIGINT, addend BIGINT, multiplier INT"
    )
    expected = {
        key: evaluate_sequentially(steps, limit) for key, steps in enumerate(groups)
    }
    assert 100 < sum(value is None for value in expected.values()) < 1400
    assert (
        dict(evaluate_recurrence(steps_df, "key", "nth", limit, chunk=4).collect())
        == expected
    )
