"""Episode recommendations based on the preferences of a user's friends."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_first,
    explode,
    lit,
    try_divide,
    when,
)

from reelyard.graph.friends import build_friend_edges, friend_top_topic
from reelyard.graph.model import Graph
from reelyard.graph.references import compute_prerequisite_distances
from reelyard.operators.concurrency import run_concurrently
from reelyard.operators.hubs import Hubs
from reelyard.operators.joins import HOT_KEY_THRESHOLD, flagged, lookup, union_all
from reelyard.operators.lineage import (
    materialize_with_count,
    materialize,
    materialize_all,
)
from reelyard.operators.ranking import add_row_numbers, top_k, top_k_per_group
from reelyard.operators.trails import (
    expand_neighbourhoods,
    count_closed_trails,
    count_trails,
    leaving,
)


def recommend_episodes(
    graph: Graph,
    k: int = 5,
    depth: int = 3,
    user_ids: Sequence[int] | None = None,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Recommend to all or the given users the top `k` episodes on their neighbourhood's most popular topic.

    A user's neighbourhood is the endpoints of their friendship trails of up to `depth` hops (at most three). Each trail
    counts as one vote for its endpoint's favourite topic. Candidates are the neighbourhood's favourite episodes on the
    top topic. Traversals from a hub (a user with more than `crowd` friends) are computed once for all who reach it.
    """
    return _recommend(
        _build_friend_network(graph, crowd),
        _linked(graph),
        _scores(graph),
        k,
        depth,
        user_ids,
    )


def build_holdout_recommendations(
    graph: Graph, depths: Sequence[int], k: int = 5, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Build recommendations for every user at each depth, excluding trails that end back at the user.

    This holds each user's own favourites out of the input, so they can be used for evaluation.
    """
    hubs, (episode_topics, scores) = _build_friend_network(
        graph, crowd
    ), materialize_all(_linked(graph), _scores(graph))

    def recommend_at_depth(depth: int) -> DataFrame:
        recommendations = _recommend(hubs, episode_topics, scores, k, depth, blind=True)
        return materialize(recommendations.select(lit(depth).alias("depth"), "*"))

    return union_all(
        run_concurrently(
            scores.sparkSession,
            *(partial(recommend_at_depth, depth) for depth in set(depths))
        )
    )


def evaluate_depths(
    graph: Graph, recommendations: DataFrame, depths: Sequence[int]
) -> DataFrame:
    """Compute coverage, hits and mean reciprocal rank per depth for `build_holdout_recommendations` output.

    A hit is a recommendation of the user's own favourite episode.
    """
    favourites = graph.users.selectExpr("user_id", "ep_fav AS episode_id")
    favourites, test_user_count = materialize_with_count(
        lookup(
            favourites, graph.episodes.select("episode_id"), "episode_id", "left_semi"
        )
    )
    all_depths = recommendations.sparkSession.range(1).select(
        explode(lit(list(depths))).alias("depth")
    )
    reciprocal_rank_sum = F.sum(when(col("hit"), 1 / col("place")).otherwise(0))
    return (
        flagged(recommendations, favourites, "hit")
        .unionByName(all_depths, allowMissingColumns=True)
        .groupBy("depth")
        .agg(
            count_if(col("place") == 1).alias("users_served"),
            count("place").alias("recommendations"),
            count_distinct("episode_id").alias("episodes_offered"),
            lit(test_user_count).cast("bigint").alias("test_users"),
            count_if("hit").alias("hits"),
            try_divide(reciprocal_rank_sum, lit(test_user_count)).alias(
                "mean_reciprocal_rank"
            ),
        )
    )


def catch_up_lists(graph: Graph, user_ids: Sequence[int] | None = None) -> DataFrame:
    """List the prerequisites of each user's recommended episodes, with how many recommendations depend on each."""
    recommendations = materialize(
        recommend_episodes(graph, user_ids=user_ids).select("user_id", "episode_id")
    )
    distances = compute_prerequisite_distances(
        graph, recommendations.select("episode_id").distinct()
    )
    prerequisites = (
        recommendations.join(distances, "episode_id")
        .groupBy("user_id", col("prerequisite_id").alias("episode_id"))
        .agg(F.min("hops").alias("hops"), count("*").cast("int").alias("needed_for"))
        .join(recommendations, ["user_id", "episode_id"], "left_anti")
    )
    return lookup(prerequisites, graph.episodes, "episode_id").select(
        "user_id", "episode_id", "title", "hops", "needed_for"
    )


def favourite_episode_scores(
    graph: Graph, depths: Sequence[int] = (1, 2), user_ids: Sequence[int] | None = None
) -> DataFrame:
    """Score and rank the favourite episodes of all trail endpoints, per user and depth."""
    edges = materialize(build_friend_edges(graph, episode_id="ep_fav"))
    favourites = count_trails(edges, depths, "episode_id", starts=user_ids).dropna()
    scored_favourites = lookup(
        favourites, _scores(graph).drop("title"), "episode_id", "left"
    )
    return add_row_numbers(
        scored_favourites, _ranking_order(), "place", keys=["src", "hops"]
    ).selectExpr(
        "src AS user_id", "hops", "episode_id", "trails", "score", "int(place) AS place"
    )


def episodes_for_friends_topic(
    graph: Graph, k: int = 5, user_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the first `k` episode links for the most popular topic among each user's direct friends."""
    topic_episodes = top_k_per_group(
        graph.topic_links.select("topic_id", "episode_id"),
        ["topic_id"],
        ["episode_id"],
        k,
    )
    return lookup(
        friend_top_topic(graph, user_ids),
        lookup(topic_episodes, graph.episodes, "episode_id"),
        "topic_id",
    ).select("user_id", "place", "topic_id", "episode_id", "title")


def recommend_by_global_topic(graph: Graph, k: int = 5) -> DataFrame:
    """Return the first `k` episode links for the overall top topic, as one list for all users who have a friend.

    Each friendship edge counts as one vote for its destination user's favourite topic.
    """
    edges = materialize(build_friend_edges(graph, topic_id="topico_fav"))
    votes = edges.dropna().groupBy("topic_id").agg(count("*").alias("votes"))
    top_topic = votes.orderBy(desc("votes"), "topic_id").limit(1)
    users_served = edges.agg(count_distinct("src")).scalar()
    topic_episodes = top_k(
        graph.topic_links.join(broadcast(top_topic), "topic_id"), ["episode_id"], k
    )
    return graph.episodes.join(broadcast(topic_episodes), "episode_id").select(
        "place",
        "topic_id",
        "votes",
        "episode_id",
        "title",
        users_served.alias("users_served"),
    )


def _recommend(
    hubs: Hubs,
    episode_topics: DataFrame,
    scores: DataFrame,
    k: int,
    depth: int,
    user_ids: Sequence[int] | None = None,
    blind: bool = False,
) -> DataFrame:
    """Return the top `k` episodes per user, holding out the user's own favourites if `blind` is set.

    The holdout can change the top topic and remove a candidate episode, so one extra of each is kept for the hubs.
    """
    neighbourhoods, votes = expand_neighbourhoods(
        hubs.ordinary, depth, "topic_id", user_ids
    )
    # Any node reachable by a walk is also reachable by a trail, so the last hop needs no check for repeated edges.
    candidate_sources = [
        (
            neighbourhoods,
            _aggregate_favourites(hubs.ordinary.withColumnRenamed("src", "via"), "via"),
            ["via"],
        )
    ]
    if hubs.count:
        reached_hubs = materialize(leaving(hubs.arrivals(depth - 1), user_ids))
        votes = hubs.with_front_runners(
            votes, reached_hubs, depth, "topic_id", leaders=1 + blind
        )
        endpoints = lookup(
            hubs.surroundings(depth, "dst"),
            hubs.edges.select("dst", "episode_id").distinct(),
            "dst",
        )
        hub_favourites = lookup(
            _aggregate_favourites(endpoints, "hub", "radius"), scores, "episode_id"
        ).join(episode_topics, "episode_id")
        keys = ["hub", "radius", "topic_id"]
        top_hub_favourites = top_k_per_group(
            hub_favourites, keys, _ranking_order(), k + blind
        ).select(*keys, "episode_id", "only_fan")
        candidate_sources.append(
            (
                reached_hubs.withColumn("radius", depth - col("hops")),
                top_hub_favourites,
                keys,
            )
        )
    if blind:
        votes = _exclude_own_votes(votes, hubs.edges, depth)

    top_topics = top_k_per_group(
        votes.dropna(), ["src"], [desc("trails"), "topic_id"], 1
    ).drop("place")
    favourites = union_all(
        lookup(lookup(reached_nodes, top_topics, "src"), node_favourites, join_keys)
        .where("NOT only_fan <=> src" if blind else "true")
        .selectExpr(
            "src AS user_id", "topic_id", "trails AS topic_trails", "episode_id"
        )
        for reached_nodes, node_favourites, join_keys in candidate_sources
    )
    candidates = lookup(
        favourites, episode_topics, episode_topics.columns, "left_semi"
    ).distinct()
    return top_k_per_group(
        lookup(candidates, scores, "episode_id"), ["user_id"], _ranking_order(), k
    ).select(
        "user_id", "place", "topic_id", "topic_trails", "episode_id", "title", "score"
    )


def _aggregate_favourites(endpoints: DataFrame, *keys: str) -> DataFrame:
    """Return distinct favourite episodes per key, setting `only_fan` to the user (dst) if only one favours it."""
    return endpoints.groupBy(*keys, "episode_id").agg(
        when(F.min("dst") == F.max("dst"), F.min("dst")).alias("only_fan")
    )


def _exclude_own_votes(votes: DataFrame, edges: DataFrame, depth: int) -> DataFrame:
    own_topics = edges.selectExpr("dst AS src", "topic_id").distinct()
    own_votes = (
        count_closed_trails(edges, depth).toDF("src", "own").join(own_topics, "src")
    )
    adjusted_votes = votes.join(own_votes, ["src", "topic_id"], "left").selectExpr(
        "src", "topic_id", "trails - nvl(own, 0)"
    )
    return adjusted_votes.toDF("src", "topic_id", "trails").where("trails > 0")


def _build_friend_network(graph: Graph, crowd: int) -> Hubs:
    return Hubs.of(
        materialize(
            build_friend_edges(graph, topic_id="topico_fav", episode_id="ep_fav")
        ),
        crowd,
    )


def _linked(graph: Graph) -> DataFrame:
    return graph.topic_links.select("episode_id", "topic_id").distinct()


def _scores(graph: Graph) -> DataFrame:
    """Score each episode as its viewers in millions, plus one for every full ten rating points."""
    return graph.episodes.selectExpr(
        "episode_id", "title", "viewers + ranking DIV 10 AS score"
    )


def _ranking_order() -> list[Column | str]:
    """Return the sort order: descending score with nulls first, then episode id."""
    return [desc_nulls_first("score"), "episode_id"]
