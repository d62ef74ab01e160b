"""Analyses of network structure and user preferences in the directed friendship graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, sort_array, struct

from reelyard.graph.model import Graph
from reelyard.operators.communities import find_communities
from reelyard.operators.components import connected_components, labels_to_groups
from reelyard.operators.joins import flagged, lookup, filter_by_ids
from reelyard.operators.lineage import materialize
from reelyard.operators.reach import estimate_reach
from reelyard.operators.trails import count_trails, list_trails


def build_friend_edges(graph: Graph, **friend_columns: str) -> DataFrame:
    """Return friendships as (src, dst) edges, adding any friend profile columns passed as `alias="column"`."""
    edges = graph.friendships.selectExpr("user_id AS src", "friend_id AS dst")
    if not friend_columns:
        return edges
    profiles = graph.users.select("user_id", *friend_columns.values()).toDF(
        "dst", *friend_columns
    )
    return lookup(edges, profiles, "dst").select("src", "dst", *friend_columns)


def with_mutual_flag(friendships: DataFrame) -> DataFrame:
    """Add a `mutual` column indicating whether the reverse edge also exists."""
    return flagged(
        friendships,
        friendships.selectExpr("friend_id AS user_id", "user_id AS friend_id"),
        "mutual",
    )


def compute_friend_degrees(graph: Graph) -> DataFrame:
    """Compute each user's out-degree, in-degree, incident edge count and distinct neighbour count (excluding self)."""
    endpoints = build_friend_edges(graph).selectExpr(
        "stack(2, src, dst, 1, 0, dst, src, 0, 1) AS (user_id, other, outward, inward)"
    )
    degrees = endpoints.groupBy("user_id").agg(
        F.sum("outward").alias("out_degree"),
        F.sum("inward").alias("in_degree"),
        expr("count_if(outward = 1 OR other != user_id) AS incident"),
        expr("count(DISTINCT nullif(other, user_id)) AS neighbours"),
    )
    return graph.users.select("user_id").join(degrees, "user_id", "left").fillna(0)


def get_friend_topic_pairs(graph: Graph) -> DataFrame:
    """Return each friendship with an array of the user's and the friend's favourite topics, in that order."""
    user_topics = graph.users.selectExpr("user_id AS src", "topico_fav AS own_topic")
    return lookup(
        build_friend_edges(graph, topic_id="topico_fav"), user_topics, "src"
    ).selectExpr(
        "src AS user_id", "dst AS friend_id", "array(own_topic, topic_id) AS topics"
    )


def get_favourite_episode_pairs(graph: Graph) -> DataFrame:
    """Return the favourite episodes of the user (`from_id`) and the friend (`to_id`) for each friendship."""
    user_favourites = graph.users.selectExpr("user_id AS src", "ep_fav AS from_id")
    return lookup(
        build_friend_edges(graph, to_id="ep_fav"), user_favourites, "src"
    ).select("from_id", "to_id")


def friend_topic_lists(
    graph: Graph, user_ids: Sequence[int] | None = None
) -> DataFrame:
    """Collect each user's friend ids and those friends' favourite topics into parallel arrays sorted by friend id."""
    friend_lists = (
        filter_by_ids(build_friend_edges(graph, topic_id="topico_fav"), "src", user_ids)
        .groupBy(col("src").alias("user_id"))
        .agg(sort_array(collect_list(struct("dst", "topic_id"))).alias("friends"))
    )
    users = filter_by_ids(graph.users, "user_id", user_ids)
    return users.join(friend_lists, "user_id", "left").selectExpr(
        "user_id",
        "topico_fav AS own_topic",
        "coalesce(friends.dst, array()) AS friend_ids",
        "coalesce(friends.topic_id, array()) AS friend_topics",
    )


def friend_top_topic(graph: Graph, user_ids: Sequence[int] | None = None) -> DataFrame:
    """For each user with friends, return the friends' most common favourite topic, or null if none has one."""
    top_topic = F.max(struct("times", (-col("topic_id")).alias("negated_id")))
    return (
        filter_by_ids(build_friend_edges(graph, topic_id="topico_fav"), "src", user_ids)
        .groupBy(col("src").alias("user_id"), "topic_id")
        .agg(count("*").alias("friends"), count("topic_id").alias("times"))
        .groupBy("user_id")
        .agg(F.sum("friends").alias("friend_count"), top_topic.alias("best"))
        .selectExpr(
            "user_id", "friend_count", "-best.negated_id AS topic_id", "best.times"
        )
    )


def topic_weights_by_depth(
    graph: Graph, depths: Sequence[int] = (1, 2), user_ids: Sequence[int] | None = None
) -> DataFrame:
    """Count trails by user, depth and the destination's favourite topic, weighting each topic as 1 minus its share."""
    edges = materialize(build_friend_edges(graph, topic_id="topico_fav"))
    counts = materialize(
        count_trails(edges, depths, "topic_id", starts=user_ids).withColumnRenamed(
            "trails", "ends"
        )
    )
    totals = counts.groupBy("src", "hops").agg(F.sum("ends").alias("trails"))
    return (
        lookup(counts, totals, ["src", "hops"])
        .selectExpr(
            "src AS user_id",
            "hops",
            "topic_id",
            "if(topic_id IS NULL, 0, ends) AS times",
            "trails",
        )
        .withColumn("weight", 1 - col("times") / col("trails"))
    )


def friends_of_friends(
    graph: Graph, depths: Sequence[int] = (2, 3), user_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the users reachable from each user by trails of exactly each given depth, with trail counts."""
    trail_counts = count_trails(
        materialize(build_friend_edges(graph)), depths, starts=user_ids
    )
    return trail_counts.toDF("user_id", "hops", "reached_id", "trails")


def friend_trails(
    graph: Graph, min_hops: int, max_hops: int, user_ids: Sequence[int] | None = None
) -> DataFrame:
    """List all trails of `min_hops` to `max_hops` edges with the users on each, showing possible introductions."""
    trails = list_trails(
        materialize(build_friend_edges(graph)), min_hops, max_hops, user_ids
    )
    return trails.toDF("user_id", "hops", "reached_id", "path")


def estimate_friend_reach(graph: Graph, max_hops: int = 4) -> DataFrame:
    """Return each user's exact friend count and the approximate number of other users reachable within `max_hops`."""
    edges = materialize(build_friend_edges(graph).where("src != dst"))
    friend_counts = edges.groupBy(col("src").alias("user_id")).agg(
        count("*").alias("friend_count")
    )
    return (
        graph.users.select("user_id")
        .join(friend_counts, "user_id", "left")
        .join(
            estimate_reach(edges, max_hops).toDF("user_id", "reach"), "user_id", "left"
        )
        .fillna(0)
    )


def find_friend_components(graph: Graph) -> DataFrame:
    """Find the weakly connected components of the friendship graph."""
    groups = labels_to_groups(
        connected_components(build_friend_edges(graph)),
        graph.users.selectExpr("user_id AS node"),
    )
    return groups.toDF("user_id", "component_id", "component_size")


def detect_friend_communities(graph: Graph) -> DataFrame:
    """Detect communities of users that are much more densely connected than expected by chance."""
    groups = labels_to_groups(
        find_communities(build_friend_edges(graph)),
        graph.users.selectExpr("user_id AS node"),
    )
    return groups.toDF("user_id", "community_id", "community_size")
