from reelyard.operators.edges import Edges
from reelyard.operators.pair_paths import shortest_paths_between
from tests.support.tables import to_multiset, create_edge_df
from tests.support.work import work_done


def test_lowest_degree_hub_is_expanded_only_once(spark, tmp_path):
    hubs = range(1000, 7000, 1000)
    edges = {
        (hub, hub + offset) for hub in hubs for offset in range(1, 700 - hub // 100)
    } | {(5000, 6000)}
    pairs = [(5000 + offset, 6000 + offset) for offset in range(1, 601)]
    with work_done(spark, tmp_path) as metrics:
        result = to_multiset(
            shortest_paths_between(
                Edges(create_edge_df(spark, edges)),
                create_edge_df(spark, pairs),
                directed=False,
            )
        )
    assert result == to_multiset(
        (src, dst, [src, 5000, 6000, dst]) for src, dst in pairs
    )
    assert metrics.shuffled_rows < 600 * 600 / 4
