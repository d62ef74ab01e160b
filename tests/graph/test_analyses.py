"""Tests for graph jobs without a unique expected result, and for non-default code paths of the other graph jobs."""

from collections import Counter
from itertools import pairwise

import pytest

from reelyard.cli import discover_jobs
from reelyard.definitions import load_job_queries, with_shared_ctes
from reelyard.graph import catalogue, recommendations, references, suggestions, topics
from reelyard.plans import episodes, viewers
from reelyard.plans.folders import open_graph
from reelyard.sources.warehouse import Warehouse
from tests.support.graphs import (
    all_pairs_distances,
    both_ways,
    shortest_distances_from,
    modularity,
    reference_pagerank,
    build_adjacency,
)
from tests.support.odd_tables import generate_skewed_network
from tests.support.tables import (
    assert_matches_sql,
    to_multiset,
    connect_duckdb,
    create_df,
    write_tables,
)

STORY_EDGES_SQL = """
    SELECT 'Episode:' || episode_id, other FROM (
        SELECT a.episode_id, 'Episode:' || b.episode_id AS other FROM placed a JOIN placed b ON b.nth = a.nth + 1
        UNION SELECT src, 'Episode:' || dst FROM links
        UNION SELECT episode_id, 'Season:' || season FROM episodes WHERE season IS NOT NULL
        UNION SELECT episode_id, 'Character:' || character_name FROM appearances
        UNION SELECT episode_id, 'Topic:' || topic_id FROM topic_links
        UNION SELECT episode_id, 'Person:' || person FROM credits
        UNION SELECT episode_id, 'Reference:' || reference_text FROM (FROM mentions UNION FROM happened_in)
    )
    UNION SELECT 'Season:' || season, 'Season:' || next_season FROM seasons WHERE next_season IS NOT NULL
"""


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def fetch_rows(folder, query):
    return set(connect_duckdb(folder).sql(with_shared_ctes(query, "graph")).fetchall())


def load_friend_graph(folder):
    users = {user for (user,) in fetch_rows(folder, "SELECT user_id FROM users")}
    return users, fetch_rows(folder, "SELECT src, dst FROM friendships")


def assert_shortest_paths(result_df, edges, nodes, target):
    distances = shortest_distances_from(
        build_adjacency((dst, src) for src, dst in edges), target
    )
    expected = [
        (episode, distances[node])
        for episode, node in nodes.items()
        if node in distances and node != target
    ]
    rows = result_df.collect()
    assert expected and to_multiset(row[:2] for row in rows) == to_multiset(expected)
    for episode, hops, path in rows:
        assert (path[0], path[-1], len(path)) == (nodes[episode], target, hops + 1)
        assert set(pairwise(path)) <= edges


def test_shortest_reference_paths(spark, folder):
    nodes = dict(fetch_rows(folder, "SELECT episode_id, episode_id FROM episodes"))
    links = fetch_rows(folder, "SELECT src, dst FROM links")
    assert_shortest_paths(
        episodes.shortest_reference_path(spark, folder), links, nodes, 1
    )


def test_shortest_connection_paths(spark, folder):
    nodes = dict(
        fetch_rows(folder, "SELECT episode_id, 'Episode:' || episode_id FROM episodes")
    )
    edges = both_ways(fetch_rows(folder, STORY_EDGES_SQL))
    assert_shortest_paths(
        episodes.shortest_connection_path(spark, folder), edges, nodes, "Episode:1"
    )
    skew_handled_df = references.find_shortest_connection_paths(
        open_graph(spark, folder), 1, crowd=0
    )
    assert_shortest_paths(skew_handled_df, edges, nodes, "Episode:1")


def test_unknown_target_episode_returns_no_paths(spark, odd_dir):
    assert episodes.shortest_reference_path(spark, odd_dir, target_id=99).isEmpty()


def test_episode_influence_matches_reference_pagerank(spark, folder):
    nodes = [
        episode for (episode,) in fetch_rows(folder, "SELECT episode_id FROM episodes")
    ]
    links = fetch_rows(folder, "SELECT src, dst FROM links WHERE src <> dst")
    rows = episodes.episode_influence(spark, folder).collect()
    expected = reference_pagerank(nodes, links, 20)
    assert {row.episode_id: row.influence for row in rows} == pytest.approx(
        expected, rel=1e-10
    )
    assert Counter({row.episode_id: row.in_links for row in rows}) == Counter(
        dst for _, dst in links
    )


def test_friend_components(spark, folder):
    users, edges = load_friend_graph(folder)
    adjacency = build_adjacency(both_ways(edges))
    expected = []
    while users:
        start = min(users)
        members = {start, *shortest_distances_from(adjacency, start)}
        expected += [(member, start, len(members)) for member in members]
        users -= members
    assert to_multiset(viewers.friend_components(spark, folder)) == to_multiset(
        expected
    )


def test_friend_communities_have_high_modularity_and_are_partition_independent(
    spark, sample_dir, request
):
    users, edges = load_friend_graph(sample_dir)
    rows = viewers.friend_communities(spark, sample_dir).collect()
    community = {row.user_id: row.community_id for row in rows}
    sizes = Counter(community.values())
    assert to_multiset(rows) == to_multiset(
        (user, community[user], sizes[community[user]]) for user in users
    )
    assert all(
        community[community_id] == community_id <= user
        for user, community_id in community.items()
    )
    assert modularity(edges, community) >= 0.6
    request.getfixturevalue("as_on_a_cluster")
    assert to_multiset(viewers.friend_communities(spark, sample_dir)) == to_multiset(
        rows
    )


def test_approx_friend_reach_is_within_tolerance(spark, folder):
    users, edges = load_friend_graph(folder)
    adjacency = build_adjacency(edges)
    rows = viewers.approx_friend_reach(spark, folder).collect()
    assert sorted(row.user_id for row in rows) == sorted(users)
    for user, friend_count, reach in rows:
        assert friend_count == len(set(adjacency[user]) - {user})
        assert reach == pytest.approx(
            len(shortest_distances_from(adjacency, user, limit=4).keys() - {user}),
            rel=0.06,
        )


@pytest.mark.parametrize(
    "analysis",
    [
        suggestions.suggest_friends,
        suggestions.suggest_new_friends,
        recommendations.recommend_episodes,
    ],
)
@pytest.mark.parametrize(
    ("users", "friendships", "crowd"), [(5, 14, 2), (40, 130, 1000), (40, 130, 6)]
)
def test_analyses_match_sql_on_skewed_network(
    spark, odd_rows, tmp_path, analysis, users, friendships, crowd
):
    folder = write_tables(
        tmp_path, **odd_rows | generate_skewed_network(users, friendships, seed=users)
    )
    result_df = analysis(open_graph(spark, folder), crowd=crowd)
    assert_matches_sql(result_df, folder, load_job_queries()[analysis.__name__])


@pytest.mark.parametrize(
    ("name", "analysis"),
    [
        ("similar_episodes", topics.similar_titles),
        ("weighted_similar_episodes", topics.weighted_similar_episodes),
        ("costar_coverage", catalogue.costar_coverage),
        ("reference_cycles", references.reference_cycles),
        ("longest_prerequisite_chain", references.longest_prerequisite_chains),
    ],
)
@pytest.mark.parametrize("crowd", [0, 3])
def test_skew_handling_preserves_results(spark, odd_dir, name, analysis, crowd):
    assert_matches_sql(
        analysis(open_graph(spark, odd_dir), crowd=crowd),
        odd_dir,
        load_job_queries()[name],
    )


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("recommend_episodes", "user_id"),
        ("catch_up_lists", "user_id"),
        ("suggest_friends", "user_id"),
        ("suggest_new_friends", "user_id"),
        ("friends_of_friends", "user_id"),
        ("friend_trails", "user_id"),
        ("topic_weights_by_depth", "user_id"),
        ("favourite_episode_scores", "user_id"),
        ("friend_top_topic", "user_id"),
        ("friend_topic_lists", "user_id"),
        ("episodes_for_friends_topic", "user_id"),
        ("next_episodes", "episode_id"),
        ("reference_details", "episode_id"),
        ("episode_prerequisites", "episode_id"),
        ("similar_episodes", "episode_id"),
        ("weighted_similar_episodes", "episode_id"),
    ],
)
def test_id_subset_matches_filtered_full_result(spark, odd_dir, name, key):
    ids = (3, 4, 5, 6, 404)
    result_df = discover_jobs()[name](spark, odd_dir, **{f"{key}s": ids})
    assert_matches_sql(
        result_df, odd_dir, f"FROM ({load_job_queries()[name]}) WHERE {key} IN {ids}"
    )


@pytest.mark.parametrize("name", ["topic_weights_by_depth", "favourite_episode_scores"])
@pytest.mark.parametrize("depth", [1, 2])
def test_single_depth_matches_filtered_full_result(spark, odd_dir, name, depth):
    result_df = discover_jobs()[name](spark, odd_dir, depths=[depth])
    assert_matches_sql(
        result_df, odd_dir, f"FROM ({load_job_queries()[name]}) WHERE hops = {depth}"
    )


def test_partial_refresh_preserves_other_users_recommendations(
    spark, odd_dir, tmp_path
):
    before = viewers.recommend_episodes(spark, odd_dir, tmp_path).collect()
    refreshed_ids = tuple(sorted({row.user_id for row in before})[::2])
    refreshed_df = viewers.recommend_episodes(
        spark, odd_dir, tmp_path, user_ids=refreshed_ids, k=1, depth=1
    )
    one_hop_sql = load_job_queries()["recommend_episodes"].replace(
        "hops <= 3", "hops <= 1"
    )
    assert_matches_sql(
        refreshed_df,
        odd_dir,
        f"FROM ({one_hop_sql}) WHERE place = 1 AND user_id IN {refreshed_ids}",
    )
    unchanged = to_multiset(row for row in before if row.user_id not in refreshed_ids)
    assert to_multiset(
        Warehouse(spark, tmp_path).read("episode_recommendations")
    ) == unchanged + to_multiset(refreshed_df)


@pytest.mark.parametrize(("users", "friendships", "crowd"), [(5, 14, 2), (40, 130, 6)])
def test_own_favourites_are_held_out_with_skew_handling(
    spark, odd_rows, tmp_path, users, friendships, crowd
):
    network = generate_skewed_network(
        users, friendships, seed=users, favourites="123456"
    )
    folder = write_tables(tmp_path / "in", **odd_rows | network)
    report_df = viewers.evaluate_recommendation_depths(
        spark, folder, tmp_path / "out", k=2
    )
    assert_matches_sql(
        report_df,
        folder,
        load_job_queries()["evaluate_recommendation_depths"].replace("<= 5", "<= 2"),
    )
    skew_handled_df = recommendations.build_holdout_recommendations(
        open_graph(spark, folder), (1, 2, 3), 2, crowd
    )
    assert to_multiset(skew_handled_df) == to_multiset(
        Warehouse(spark, tmp_path / "out").read("recommendations_by_depth")
    )


def test_shortest_paths_between_friends_favourite_episodes(spark, odd_dir):
    favourite_pairs_sql = """
        SELECT a.ep_fav, b.ep_fav FROM friendships JOIN users a ON a.user_id = src JOIN users b ON b.user_id = dst
        SEMI JOIN episodes x ON x.episode_id = a.ep_fav SEMI JOIN episodes y ON y.episode_id = b.ep_fav
        WHERE a.ep_fav <> b.ep_fav
    """
    links = fetch_rows(
        odd_dir, "SELECT 'Episode:' || src, 'Episode:' || dst FROM links"
    )
    edges = {
        "references": links,
        "any": both_ways(fetch_rows(odd_dir, STORY_EDGES_SQL)),
    }
    distances = {
        route: all_pairs_distances(route_edges) for route, route_edges in edges.items()
    }
    rows = episodes.episode_pair_paths(spark, odd_dir).collect()
    expected = [
        (*pair, route)
        for pair in fetch_rows(odd_dir, favourite_pairs_sql)
        for route in edges
    ]
    assert expected and to_multiset(row[:3] for row in rows) == to_multiset(expected)
    for from_id, to_id, route, hops, path in rows:
        endpoints = f"Episode:{from_id}", f"Episode:{to_id}"
        assert hops == distances[route].get(endpoints) == (path and len(path) - 1)
        assert not path or (
            (path[0], path[-1]) == endpoints and set(pairwise(path)) <= edges[route]
        )


def test_episode_pair_paths_accepts_single_pair_or_pairs_table(spark, tmp_path):
    rows = {
        "episode_rows": [(n, str(n)) for n in range(4)],
        "reference_rows": [(1, "a", "2", "3"), (2, "b", "0", "2")],
    }
    folder = write_tables(tmp_path / "in", **rows)
    create_df(
        spark, [(3, 0), (3, 0), (3, 3), (3, 404)], "from_id BIGINT, to_id BIGINT"
    ).write.parquet(f"{tmp_path}/pairs")
    for kwargs in ({"pair": (3, 0)}, {"pairs_path": f"{tmp_path}/pairs"}):
        result_df = episodes.episode_pair_paths(
            spark, folder, routes=["references"], **kwargs
        )
        assert to_multiset(result_df) == to_multiset(
            [(3, 0, "references", 2, ["Episode:3", "Episode:2", "Episode:0"])]
        )
