"""Viewer segmentation by profile and preferences, for recommendations that don't require friendship data."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    from_json,
    greatest,
    least,
    lit,
    lower,
    nullif,
    pmod,
    sort_array,
    struct,
    trim,
    xxhash64,
)

from reelyard.graph.model import Graph
from reelyard.operators.joins import lookup
from reelyard.operators.lineage import materialize_with_count, materialize
from reelyard.operators.ranking import top_k, top_k_per_group

CATEGORICAL_FEATURES = (
    "nationality",
    "social",
    "relationship",
    "kids",
    "personality",
    "activity",
    "topico_fav",
)

# The user's age, and the season and viewer count of their favorite episode.
NUMERIC_FEATURES = ("age", "season", "viewers")

# A value gets its own index if at least one in this many users has it. This bounds the values collected to the driver.
MAX_INDEXED_VALUES = 2000
# Rarer values are hashed into this many additional buckets per feature.
RARE_VALUE_BUCKETS = 4096

# k-means converges when no centroid moves farther than this.
TOLERANCE = 1e-2
USERS_PER_TASK = 50_000
SEED = 7


def build_viewer_segments(graph: Graph, num_segments: int = 8, k: int = 5) -> DataFrame:
    """Assign each user a k-means `segment`, along with its size, top topic and `k` most popular episodes.

    Segments are numbered from 1 in descending order of size. A user's own favorite is never recommended to them.
    """
    episodes = graph.episodes.selectExpr(
        "episode_id AS ep_fav", "season", "viewers", "true AS can_be_watched"
    )
    members = materialize(
        _cluster_users(lookup(graph.users, episodes, "ep_fav", "left"), num_segments)
    )

    def get_top_values(df: DataFrame, column: str, limit: int) -> DataFrame:
        value_counts = (
            df.where(col(column).isNotNull()).groupBy("cluster", column).count()
        )
        return top_k_per_group(
            value_counts, ["cluster"], [desc("count"), column], limit
        )

    sizes = members.groupBy("cluster").agg(
        count("*").alias("segment_size"), F.min("user_id").alias("first_user")
    )
    top_topics = get_top_values(members, "topico_fav", 1).selectExpr(
        "cluster", "topico_fav AS topic_id"
    )
    top_episodes = (
        get_top_values(members.where("can_be_watched"), "ep_fav", k + 1)
        .groupBy("cluster")
        .agg(
            sort_array(collect_list(struct("place", "ep_fav")))["ep_fav"].alias("liked")
        )
    )
    segment_summaries = (
        top_k(sizes, [desc("segment_size"), "first_user"], num_segments, "segment")
        .join(top_topics.join(graph.topics, "topic_id", "left"), "cluster", "left")
        .join(top_episodes, "cluster", "left")
    )
    recommendations = F.filter(
        coalesce("liked", array()), lambda episode: ~episode.eqNullSafe(col("ep_fav"))
    )
    return members.join(broadcast(segment_summaries), "cluster").select(
        "user_id",
        "segment",
        "segment_size",
        col("topic_id").alias("top_topic_id"),
        col("label").alias("top_topic_label"),
        F.slice(recommendations, 1, k).alias("recommended_episode_ids"),
    )


def _cluster_users(users: DataFrame, num_segments: int) -> DataFrame:
    users, user_count = materialize_with_count(users)
    output_cols = ["user_id", "ep_fav", "topico_fav", "can_be_watched"]
    if not user_count:
        return users.select(*output_cols, lit(0).alias("cluster"))
    # Initial centroids are sampled by row position, so partition and sort deterministically for reproducible results.
    points = materialize(
        _with_features(users, user_count)
        .select(*output_cols, "features")
        .repartition(user_count // USERS_PER_TASK + 1, "user_id")
        .sortWithinPartitions("user_id")
    )
    # k-means can't produce more clusters than there are distinct points.
    num_clusters = points.select("features").distinct().limit(num_segments).count()
    if num_clusters < 2:
        return points.select(*output_cols, lit(0).alias("cluster"))
    model = KMeans(
        k=num_clusters,
        seed=SEED,
        tol=TOLERANCE,
        maxIter=2**31 - 1,
        predictionCol="cluster",
    ).fit(points)
    return model.transform(points).select(*output_cols, "cluster")


def _with_features(users: DataFrame, user_count: int) -> DataFrame:
    """Add the `features` vector. Numeric features have outliers, so they are median-centered, IQR-scaled and clipped."""
    scaled_cols = {}
    for name, quartiles in zip(
        NUMERIC_FEATURES,
        users.approxQuantile(list(NUMERIC_FEATURES), [0.25, 0.5, 0.75], 1e-4),
    ):
        q1, median, q3 = quartiles or (0, 0, 0)
        scaled = (coalesce(name, lit(median)) - median) / (q3 - q1 or 1)
        scaled_cols[f"scaled_{name}"] = greatest(least(scaled, lit(2.0)), lit(-2.0))
    index_cols = {
        f"slot_{name}": index
        for name, index in _index_categories(users, user_count).items()
    }
    one_hot_cols = [f"is_{name}" for name in CATEGORICAL_FEATURES]
    users = users.withColumns(scaled_cols | index_cols)
    users = (
        OneHotEncoder(
            inputCols=list(index_cols), outputCols=one_hot_cols, dropLast=False
        )
        .fit(users)
        .transform(users)
    )
    assembler = VectorAssembler(
        inputCols=[*scaled_cols, *one_hot_cols], outputCol="features"
    )
    return assembler.transform(users).withMetadata("features", {})


def _index_categories(users: DataFrame, user_count: int) -> dict[str, Column]:
    """Return an expression for each categorical feature that maps the user's value to a numeric index."""
    values = {
        name: coalesce(lower(trim(col(name).cast("string"))), lit(""))
        for name in CATEGORICAL_FEATURES
    }
    frequent_hashes = dict(
        users.select(*(value.alias(name) for name, value in values.items()))
        .unpivot([], None, "category", "value")
        .groupBy("category", "value")
        .count()
        .where(col("count") * MAX_INDEXED_VALUES >= user_count)
        .groupBy("category")
        .agg(sort_array(collect_list(xxhash64("value"))))
        .collect()
    )
    indices = {}
    for name, value in values.items():
        vocabulary = frequent_hashes.get(name, [])
        value_hash = xxhash64(value)
        position = array_position(
            from_json(lit(str(vocabulary)), "ARRAY<BIGINT>"), value_hash
        )
        indices[name] = coalesce(
            nullif(position, lit(0)),
            len(vocabulary) + 1 + pmod(value_hash, lit(RARE_VALUE_BUCKETS)),
        )
    return indices
