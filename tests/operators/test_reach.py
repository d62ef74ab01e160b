import random
from collections import Counter
from functools import cache
from itertools import pairwise

import pytest

from reelyard.operators.edges import Edges
from reelyard.operators.pagerank import pagerank
from reelyard.operators.pair_paths import shortest_paths_between
from reelyard.operators.reach import (
    estimate_reach,
    longest_descending_paths,
    shortest_distances,
    shortest_paths_to,
)
from tests.support.graphs import (
    all_pairs_distances,
    both_ways,
    shortest_distances_from,
    reference_pagerank,
    random_edges,
    build_adjacency,
)
from tests.support.tables import to_multiset, create_edge_df, create_df

RING_EDGES = {(node, (node + 1) % 150) for node in range(150)}


def create_node_df(spark, nodes):
    return create_df(spark, [(node,) for node in nodes], "node BIGINT")


@pytest.fixture(scope="module", params=[1000, 3], ids=["written out", "bundled"])
def linked(spark, request):
    """Return (nodes, edge pairs, `Edges`) for a graph built from many small groups and three large overlapping ones."""
    rng, nodes = random.Random(4), range(-10, 50)
    sizes = [9, 7, 5, *[1, 1, 2] * 12]
    src_rows, dst_rows = (
        [
            (node, via)
            for via, size in enumerate(sizes)
            for node in rng.sample(nodes, size)
        ]
        for _ in "th"
    )
    edges = Edges.through(
        create_df(spark, src_rows, "src BIGINT, via INT"),
        create_df(spark, dst_rows, "dst BIGINT, via INT"),
        crowd=request.param,
    )
    assert bool(edges.bundles) == (request.param < 9)
    return (
        nodes,
        {
            (src, dst)
            for src, src_via in src_rows
            for dst, dst_via in dst_rows
            if src_via == dst_via
        },
        edges,
    )


@pytest.mark.parametrize(
    "edges",
    [random_edges(1, 40, 55), random_edges(2, 60, 400), RING_EDGES],
    ids=["thin", "dense", "ring"],
)
def test_distances_between_all_connected_pairs(spark, edges):
    result = shortest_distances(Edges(create_edge_df(spark, edges)))
    assert to_multiset(result) == to_multiset(
        (*pair, hops) for pair, hops in all_pairs_distances(edges).items()
    )
    checkpoint_dirs = {file.rpartition("/")[0] for file in result.inputFiles()}
    assert len(checkpoint_dirs) < 20


@pytest.mark.parametrize("how_many", [1, 12])
def test_distances_from_given_start_nodes(spark, how_many):
    edges = random_edges(3, 30, 60)
    starts = sorted({src for src, _ in edges})[:how_many]
    expected = [
        (*pair, hops)
        for pair, hops in all_pairs_distances(edges).items()
        if pair[0] in starts
    ]
    assert to_multiset(
        shortest_distances(
            Edges(create_edge_df(spark, edges)), create_node_df(spark, starts)
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize("starts", [None, range(0, 12)])
def test_distances_through_groups(spark, linked, starts):
    _, pairs, edges = linked
    expected = [
        (*pair, hops)
        for pair, hops in all_pairs_distances(pairs).items()
        if starts is None or pair[0] in starts
    ]
    assert to_multiset(
        shortest_distances(edges, starts and create_node_df(spark, starts))
    ) == to_multiset(expected)


def test_single_source_search_avoids_join_explosion_on_hot_key(spark):
    members = spark.range(100_000).selectExpr("id", "0 AS via")
    edges = Edges.through(members.toDF("src", "via"), members.toDF("dst", "via"))
    assert to_multiset(
        shortest_distances(edges, create_node_df(spark, [5])).groupBy("hops").count()
    ) == to_multiset([(1, 100_000)])


@pytest.mark.parametrize("directed", [True, False])
def test_shortest_pair_paths_using_or_bypassing_landmarks(spark, linked, directed):
    nodes, pairs, edges = linked
    valid_edges = pairs if directed else both_ways(pairs)
    query_pairs = {(a, b) for a in nodes for b in nodes if a != b}
    distances = all_pairs_distances(valid_edges)
    result = shortest_paths_between(
        edges, create_edge_df(spark, query_pairs), directed, crowd=3
    ).collect()
    lengths = [(row.src, row.dst, row.path and len(row.path) - 1) for row in result]
    assert to_multiset(lengths) == to_multiset(
        (*pair, distances.get(pair)) for pair in query_pairs
    )
    for row in (row for row in result if row.path):
        assert (row.path[0], row.path[-1]) == (row.src, row.dst) and set(
            pairwise(row.path)
        ) <= valid_edges


@pytest.mark.parametrize("directed", [True, False])
def test_paths_follow_edges_and_are_shortest(spark, linked, directed):
    _, pairs, edges = linked
    target = Counter(dst for _, dst in sorted(pairs)).most_common(1)[0][0]
    chain_edges = set(pairwise([*range(1000, 1020), target]))
    valid_edges = pairs | chain_edges if directed else both_ways(pairs | chain_edges)
    result = shortest_paths_to(
        edges.plus(create_edge_df(spark, chain_edges)),
        create_node_df(spark, [target]),
        directed,
    ).collect()
    expected = shortest_distances_from(
        build_adjacency((dst, src) for src, dst in valid_edges), target
    ) | {target: 0}
    assert to_multiset((row.node, row.hops) for row in result) == to_multiset(
        expected.items()
    )
    for node, hops, path in result:
        assert (path[0], path[-1], len(path)) == (node, target, hops + 1)
        assert set(pairwise(path)) <= valid_edges


def test_longest_descending_paths(spark, linked):
    nodes, pairs, edges = linked
    adjacency = build_adjacency((src, dst) for src, dst in pairs if dst < src)
    path_length = cache(
        lambda node: max(
            (path_length(dst) + 1 for dst in adjacency.get(node, ())), default=0
        )
    )
    expected = [
        (node, path_length(node), max(sorted(adjacency[node]), key=path_length))
        for node in adjacency
    ]
    assert to_multiset(
        longest_descending_paths(create_node_df(spark, nodes), edges)
    ) == to_multiset(expected)


def test_longest_descending_paths_ignore_shortcut_edges(spark):
    edges = Edges(
        create_edge_df(
            spark,
            both_ways(RING_EDGES) | {(node, node // 2) for node in range(0, 150, 30)},
        )
    )
    assert to_multiset(
        longest_descending_paths(create_node_df(spark, range(150)), edges)
    ) == to_multiset((n, n, n - 1) for n in range(1, 150))


def test_small_neighbourhoods_are_counted_exactly(spark):
    edges = random_edges(6, 60, 100)
    adjacency = build_adjacency(edges)
    expected = {
        node: len(shortest_distances_from(adjacency, node, limit=3).keys() - {node})
        for node in adjacency
    }
    assert dict(estimate_reach(create_edge_df(spark, edges), 3).collect()) == expected


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_pagerank_with_self_loops_dangling_and_isolated_nodes(
    spark, linked, iterations
):
    nodes, pairs, edges = linked
    non_loop_edges = {(src, dst) for src, dst in pairs if src != dst}
    rows = pagerank(create_node_df(spark, nodes), edges, iterations, 0.85).collect()
    assert non_loop_edges != pairs
    expected = reference_pagerank(nodes, non_loop_edges, iterations)
    assert {row.node: row.rank for row in rows} == pytest.approx(expected, rel=1e-12)
    assert Counter({row.node: row.in_degree for row in rows}) == Counter(
        dst for _, dst in non_loop_edges
    )
