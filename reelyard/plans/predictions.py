"""Jobs that train a model and generate predictions.

Each job holds out some known outcomes from training, so its output can also be used to evaluate the model.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelyard.functions.days import month_start
from reelyard.graph.friends import build_friend_edges
from reelyard.learning import audience, demand, friendships, products, segments
from reelyard.plans.folders import open_graph, open_tables
from reelyard.plans.purchases import DEFAULT_RUN_DAY

LAST_FULL_MONTH = month_start(DEFAULT_RUN_DAY, -1)


def forecast_product_demand(
    spark: SparkSession, input_dir: str, month: date = LAST_FULL_MONTH
) -> DataFrame:
    """Forecast unit demand per product for `month` from prior months, as a basis for reorder quantities."""
    tables = open_tables(spark, input_dir)
    return demand.forecast_product_demand(
        tables["store_orderlines"], tables["store_products"], month
    )


def predict_repeat_purchase(
    spark: SparkSession, input_dir: str, month: date = LAST_FULL_MONTH
) -> DataFrame:
    """Predict each customer's probability of ordering in `month` from prior months, for discount targeting."""
    tables = open_tables(spark, input_dir)
    return demand.predict_repeat_purchase(
        tables["store_customers"], tables["store_orders"], month
    )


def recommend_products(
    spark: SparkSession, input_dir: str, before: date = LAST_FULL_MONTH, k: int = 5
) -> DataFrame:
    """Recommend `k` new products per customer, training on purchases made prior to the `before` date."""
    tables = open_tables(spark, input_dir)
    return products.recommend_products(
        tables["store_orderlines"],
        tables["store_customers"],
        tables["store_products"],
        before,
        k,
    )


def estimate_missing_viewers(
    spark: SparkSession, input_dir: str, hold_out_every: int = 5
) -> DataFrame:
    """Impute missing viewer counts so that those episodes can be scored for recommendations.

    Episodes whose id is a multiple of `hold_out_every` are also estimated, as a test set; 0 disables the holdout.
    """
    is_holdout = _is_multiple(col("episode_id"), hold_out_every)
    return audience.estimate_viewers(open_graph(spark, input_dir).episodes, is_holdout)


def predict_friendships(
    spark: SparkSession,
    input_dir: str,
    k: int = 4,
    hold_out_every: int = 5,
    training_users: int = 200_000,
) -> DataFrame:
    """Predict likely new friends for each user from profiles and existing friendships.

    Friendships whose two ids sum to a multiple of `hold_out_every` are held out as a test set; 0 disables the holdout.
    The classifier is trained on candidates for up to roughly `training_users` users, then applied to all users.
    """
    graph = open_graph(spark, input_dir)
    train_edges = build_friend_edges(graph).where(
        ~_is_multiple(col("src") + col("dst"), hold_out_every)
    )
    return friendships.predict_friendships(graph.users, train_edges, k, training_users)


def viewer_segments(
    spark: SparkSession, input_dir: str, segment_count: int = 8
) -> DataFrame:
    """Cluster viewers by profile and preferences, so users without friends get segment-based recommendations."""
    return segments.build_viewer_segments(open_graph(spark, input_dir), segment_count)


def _is_multiple(value: Column, of: int) -> Column:
    return value % of == 0 if of else lit(False)
