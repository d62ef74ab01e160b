from itertools import combinations, pairwise

from reelyard.operators import joins
from reelyard.operators.edges import Edges
from reelyard.operators.reach import shortest_paths_to
from tests.support.tables import to_multiset, create_df
from tests.support.work import work_done


def test_bfs_does_not_reshuffle_edges_per_level_when_frontier_exceeds_broadcast_threshold(
    spark, as_on_a_cluster, monkeypatch, tmp_path
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    path_nodes = list("abcdefg")
    pairs = [*pairwise(path_nodes), *combinations(map(str, range(200)), 2)]
    edges = Edges(create_df(spark, pairs, "src STRING, dst STRING"))
    target_df = create_df(spark, [("a",)], "node STRING")
    with work_done(spark, tmp_path) as metrics:
        actual = to_multiset(shortest_paths_to(edges, target_df, directed=False))
    assert actual == to_multiset(
        (node, hops, path_nodes[hops::-1]) for hops, node in enumerate(path_nodes)
    )
    assert metrics.shuffled_rows < 6 * len(pairs)
