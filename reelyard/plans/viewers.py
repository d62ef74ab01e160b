"""Jobs that analyse the viewer friendship graph and generate recommendations.

The input folder contains either source records or a graph written by the load jobs. Jobs process all users unless
`user_ids` is provided.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelyard.graph import friends, recommendations, suggestions
from reelyard.operators.joins import filter_by_ids
from reelyard.plans.folders import open_graph, open_output
from reelyard.sources.warehouse import Table

RECOMMENDATIONS = Table("episode_recommendations", key=("user_id", "place"))
TRIAL_RECOMMENDATIONS = Table(
    "recommendations_by_depth", key=("depth", "user_id", "place")
)


def recommend_episodes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    user_ids: Sequence[int] | None = None,
    k: int = 5,
    depth: int = 3,
) -> DataFrame:
    """Recommend `k` episodes per user based on the favourites of friends within `depth` hops.

    Overwrites the stored recommendations for the users included in this run.
    """
    warehouse = open_output(spark, output_dir)
    recs = recommendations.recommend_episodes(
        open_graph(spark, input_dir), k, depth, user_ids
    )
    if user_ids is not None and RECOMMENDATIONS in warehouse:
        other_user_recs = warehouse.read(RECOMMENDATIONS).where(
            ~col("user_id").isin(list(user_ids))
        )
        recs = recs.unionByName(other_user_recs)
    warehouse.commit(replace={RECOMMENDATIONS: recs})
    return filter_by_ids(warehouse.read(RECOMMENDATIONS), "user_id", user_ids)


def evaluate_recommendation_depths(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    depths: Sequence[int] = (1, 2, 3),
    k: int = 5,
) -> DataFrame:
    """Measure user coverage and the hit rate on users' own favourites at each friendship depth.

    Each user's own favourites are held out when building their recommendations. The lists for all depths are stored.
    """
    graph = open_graph(spark, input_dir)
    holdout_recs = recommendations.build_holdout_recommendations(graph, depths, k)
    open_output(spark, output_dir).commit(replace={TRIAL_RECOMMENDATIONS: holdout_recs})
    return recommendations.evaluate_depths(graph, holdout_recs, depths)


def catch_up_lists(
    spark: SparkSession, input_dir: str, user_ids: Sequence[int] | None = None
) -> DataFrame:
    """List the prerequisite episodes each user should watch before their recommended episodes."""
    return recommendations.catch_up_lists(open_graph(spark, input_dir), user_ids)


def episodes_for_friends_topic(
    spark: SparkSession,
    input_dir: str,
    k: int = 5,
    user_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Recommend `k` episodes per user on the most popular topic among their direct friends."""
    return recommendations.episodes_for_friends_topic(
        open_graph(spark, input_dir), k, user_ids
    )


def episodes_for_global_topic(
    spark: SparkSession, input_dir: str, k: int = 5
) -> DataFrame:
    """Recommend `k` episodes on the most popular topic across all friendships."""
    return recommendations.recommend_by_global_topic(open_graph(spark, input_dir), k)


def favourite_episode_scores(
    spark: SparkSession,
    input_dir: str,
    depths: Sequence[int] = (1, 2),
    user_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Score and rank the favourite episodes of each user's friends, separately for each friendship depth."""
    return recommendations.favourite_episode_scores(
        open_graph(spark, input_dir), depths, user_ids
    )


def suggest_friends(
    spark: SparkSession,
    input_dir: str,
    k: int = 4,
    user_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Suggest similar users as friends, one for each of a user's first `k` trails of two to four hops."""
    return suggestions.suggest_friends(open_graph(spark, input_dir), k, user_ids)


def suggest_new_friends(
    spark: SparkSession,
    input_dir: str,
    k: int = 4,
    user_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Suggest `k` distinct similar users to each user, excluding the user and their existing friends."""
    return suggestions.suggest_new_friends(open_graph(spark, input_dir), k, user_ids)


def friend_top_topic(
    spark: SparkSession, input_dir: str, user_ids: Sequence[int] | None = None
) -> DataFrame:
    """Find the most popular topic among each user's direct friends."""
    return friends.friend_top_topic(open_graph(spark, input_dir), user_ids)


def friend_topic_lists(
    spark: SparkSession, input_dir: str, user_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return each user's favourite topic along with lists of their friends and those friends' favourite topics."""
    return friends.friend_topic_lists(open_graph(spark, input_dir), user_ids)


def friend_topic_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every friendship with both users' favourite topics."""
    return friends.get_friend_topic_pairs(open_graph(spark, input_dir))


def topic_weights_by_depth(
    spark: SparkSession,
    input_dir: str,
    depths: Sequence[int] = (1, 2),
    user_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Compute counts and weights for the favourite topics of each user's friends at each friendship depth."""
    return friends.topic_weights_by_depth(
        open_graph(spark, input_dir), depths, user_ids
    )


def friend_degrees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each user's out-degree, in-degree and undirected degree in the friendship graph."""
    return friends.compute_friend_degrees(open_graph(spark, input_dir))


def friends_of_friends(
    spark: SparkSession,
    input_dir: str,
    depths: Sequence[int] = (2, 3),
    user_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Find the users reachable from each user at each exact hop count in `depths`, with the number of trails."""
    return friends.friends_of_friends(open_graph(spark, input_dir), depths, user_ids)


def friend_trails(
    spark: SparkSession,
    input_dir: str,
    shortest: int = 2,
    longest: int = 2,
    user_ids: Sequence[int] | None = None,
) -> DataFrame:
    """List every trail from a user to a friend of a friend, to show who can introduce them."""
    return friends.friend_trails(
        open_graph(spark, input_dir), shortest, longest, user_ids
    )


def approx_friend_reach(
    spark: SparkSession, input_dir: str, hops: int = 4
) -> DataFrame:
    """Estimate how many users are within `hops` hops of each user, as the potential audience for a suggestion."""
    return friends.estimate_friend_reach(open_graph(spark, input_dir), hops)


def friend_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the connected components of the friendship graph, to identify users who cannot reach each other."""
    return friends.find_friend_components(open_graph(spark, input_dir))


def friend_communities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect densely connected communities in the friendship graph."""
    return friends.detect_friend_communities(open_graph(spark, input_dir))
