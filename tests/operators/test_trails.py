from collections import Counter

import pytest
from pyspark.sql.functions import expr

from reelyard.operators import joins
from reelyard.operators.trails import expand_neighbourhoods, count_trails, list_trails
from tests.support.graphs import all_pairs_distances, all_trails, random_edges
from tests.support.tables import to_multiset, create_edge_df
from tests.support.work import work_done


def test_trails_may_repeat_nodes_but_not_edges(spark):
    trails = list_trails(
        create_edge_df(spark, [(1, 2), (2, 1), (2, 3), (3, 1)]), 1, 4, starts=[1]
    )
    assert sorted(row.path for row in trails.collect()) == [
        [1, 2],
        [1, 2, 1],
        [1, 2, 3],
        [1, 2, 3, 1],
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_trail_counts_match_brute_force(spark, seed):
    edges = random_edges(seed, nodes=7, edges=28)
    expected = Counter(
        (trail[0], hops, trail[-1])
        for hops in (1, 2, 3, 4)
        for trail in all_trails(edges, hops)
    )
    assert to_multiset(
        count_trails(create_edge_df(spark, edges), [1, 2, 3, 4])
    ) == to_multiset((*key, n) for key, n in expected.items())


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_neighbourhoods_by_destination_attribute_from_given_start_nodes(spark, radius):
    edges = random_edges(3, nodes=9, edges=28)
    starts = sorted({src for src, _ in edges})[:5]
    labelled_edges = create_edge_df(spark, edges).withColumn(
        "kind", expr("nullif(pmod(dst, 3), 0)")
    )
    trails = [
        trail
        for hops in range(1, radius + 1)
        for trail in all_trails(edges, hops)
        if trail[0] in starts
    ]
    expected_counts = Counter((trail[0], trail[-1] % 3 or None) for trail in trails)
    inner_pairs = {
        pair
        for pair, hops in all_pairs_distances(edges).items()
        if hops < radius and pair[0] in starts
    }
    neighbours, trail_counts = expand_neighbourhoods(
        labelled_edges, radius, "kind", starts
    )
    assert to_multiset(trail_counts) == to_multiset(
        (*key, n) for key, n in expected_counts.items()
    )
    assert set(to_multiset(neighbours)) == inner_pairs | {
        (start, start) for start in starts
    }


def test_unsupported_neighbourhood_radius_raises(spark):
    with pytest.raises(ValueError, match="radius"):
        expand_neighbourhoods(create_edge_df(spark, []), 4, "dst")


def test_aggregation_parallelism_scales_with_trail_count(
    spark, as_on_a_cluster, monkeypatch, tmp_path
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 4000)
    edges = create_edge_df(
        spark,
        {
            (node, (4 * node + offset) % 2000)
            for node in range(2000)
            for offset in range(4)
        },
    )
    with work_done(spark, tmp_path) as metrics:
        assert count_trails(edges, [2, 3]).count() > 150_000
    assert metrics.most_rows_in_a_task < 10_000
