import random

import pytest

from reelyard.operators.leaderboard import find_top_k_before_change
from tests.support.one_by_one import top_k_by_score
from tests.support.tables import to_multiset, create_df


@pytest.mark.parametrize(
    ("seed", "k", "far_ahead"),
    [(1, 1, 0), (2, 4, 0), (3, 9, 0), (4, 30, 0), (5, 3, 3), (6, 5, 3)],
)
def test_top_k_matches_full_reranking_at_each_timestamp(
    spark, as_on_a_cluster, seed, k, far_ahead
):
    rng = random.Random(seed)
    initial_scores = {
        member: rng.randrange(8) - 300 * (member > 9) + 300 * (member < far_ahead)
        for member in range(12)
    }
    scores = dict(initial_scores)
    changes = []
    expected = []
    for timestamp in sorted(rng.sample(range(1, 5000), 70)):
        updated_members = rng.sample(range(15), rng.randint(1, 3))
        expected += [
            (timestamp, member)
            for member in updated_members
            if member in top_k_by_score(scores, k)
        ]
        for member in updated_members:
            changes.append((timestamp, member, rng.randint(-2, 3)))
            scores[member] = scores.get(member, 0) + changes[-1][2]
    result_df = find_top_k_before_change(
        create_df(spark, initial_scores.items(), "member BIGINT, score BIGINT"),
        create_df(spark, changes, "moment BIGINT, member BIGINT, delta BIGINT"),
        k,
    )
    assert to_multiset(result_df) == to_multiset(expected)
