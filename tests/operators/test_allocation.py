import random
from collections import Counter

import pytest

from reelyard.operators.allocation import find_contested_claims, refused_requests
from reelyard.operators.ranking import Ordered
from tests.support.tables import create_df

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def get_refused_requests(spark, claims, stock, **options):
    contested_df = find_contested_claims(
        create_df(spark, claims, "request BIGINT, item BIGINT, units INT"),
        create_df(spark, stock.items(), "item BIGINT, stock INT"),
    )
    queue = Ordered.of(contested_df, ["item"], ["request"])
    return sorted(row.request for row in refused_requests(queue, **options).collect())


def get_refused_requests_sequentially(claims, stock):
    remaining_stock, rejected = Counter(stock), []
    for request in sorted({claim[0] for claim in claims}):
        demand = Counter(
            item
            for claim_request, item, units in claims
            if claim_request == request and item in stock
            for _ in range(units)
        )
        if all(units <= remaining_stock[item] for item, units in demand.items()):
            remaining_stock.subtract(demand)
        else:
            rejected.append(request)
    return rejected


def test_rejected_request_does_not_consume_stock(spark):
    assert get_refused_requests(spark, [(1, 7, 6), (2, 7, 6), (3, 7, 4)], {7: 10}) == [
        2
    ]


@pytest.mark.parametrize(("seed", "replay_claims"), [(1, 1), (2, 12), (3, 10_000)])
def test_random_claims_with_hot_key_match_sequential_allocation(
    spark, seed, replay_claims
):
    rng = random.Random(seed)
    stock = {0: 70} | {item: rng.randrange(-1, 25) for item in range(1, 8)}
    claims = [
        (rng.randrange(90), rng.choice([0, 0, 0, 0, *range(9)]), rng.randint(1, 4))
        for _ in range(200)
    ]
    assert get_refused_requests(
        spark, claims, stock, replay_claims=replay_claims
    ) == get_refused_requests_sequentially(claims, stock)


def test_resolves_chain_of_dependent_requests(spark):
    claims = [
        (request, item, 1) for request in range(300) for item in (request, request + 1)
    ]
    assert get_refused_requests(
        spark, claims, dict.fromkeys(range(301), 1), replay_claims=120
    ) == list(range(1, 300, 2))
