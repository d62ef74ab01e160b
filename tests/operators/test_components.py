from collections import Counter
from itertools import combinations, pairwise

import pytest

from reelyard.operators.communities import find_communities
from reelyard.operators.components import (
    connected_components,
    cyclic_components,
    labels_to_groups,
)
from tests.support.graphs import all_pairs_distances, both_ways, random_edges
from tests.support.tables import to_multiset, create_edge_df

PATH_EDGES = set(pairwise(range(300)))
CHAINED_CYCLE_EDGES = set(pairwise(range(24))) | {
    (node + 2, node) for node in range(0, 24, 3)
}


def reference_strong_components(edges):
    distances = all_pairs_distances(edges)
    labels = {}
    for src, dst in distances:
        if (dst, src) in distances:
            labels[src] = min(dst, labels.get(src, dst))
    sizes = Counter(labels.values())
    return to_multiset((node, label, sizes[label]) for node, label in labels.items())


@pytest.mark.parametrize(
    "edges", [random_edges(1, 120, 70), PATH_EDGES], ids=["scattered", "path"]
)
def test_connected_components(spark, edges):
    assert to_multiset(
        labels_to_groups(connected_components(create_edge_df(spark, edges)))
    ) == reference_strong_components(both_ways(edges))


@pytest.mark.parametrize(
    ("edges", "small_part_edges"),
    [
        (random_edges(2, 60, 110), 2000),
        (random_edges(3, 60, 110), 3),
        (CHAINED_CYCLE_EDGES, 0),
        (PATH_EDGES | {(299, 0)}, 50),
    ],
    ids=["small parts", "large parts", "cycles in a row", "one long cycle"],
)
def test_cyclic_components(spark, edges, small_part_edges):
    assert to_multiset(
        labels_to_groups(
            cyclic_components(create_edge_df(spark, edges), small_part_edges)
        )
    ) == reference_strong_components(edges)


def test_cliques_joined_by_single_edges_are_communities(spark):
    cliques = [range(start, start + 6) for start in range(0, 36, 6)]
    edges = {pair for clique in cliques for pair in combinations(clique, 2)} | {
        (1, 7),
        (8, 14),
        (15, 21),
        (3, 3),
    }
    result_df = labels_to_groups(find_communities(create_edge_df(spark, edges)))
    assert to_multiset(result_df) == to_multiset(
        (node, clique[0], 6) for clique in cliques for node in clique
    )
