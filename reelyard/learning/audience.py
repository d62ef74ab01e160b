"""Imputation of missing episode viewer counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, shiftright, when

from reelyard.learning.linear import fit_linear_regression
from reelyard.operators.joins import lookup
from reelyard.operators.lineage import materialize_with_metrics

# Episodes whose ids differ only in these low bits share a bucket (`stretch`), the fallback for sparse seasons.
EPISODE_BUCKET_BITS = 5

# Smoothing strength: the weight, in episodes, that each group mean gives to the next coarser mean.
PRIOR_EPISODES = 0.5


def estimate_viewers(episodes: DataFrame, held_out: Column) -> DataFrame:
    """Estimate viewers for episodes with no count and for `held_out` episodes, whose counts the model never sees.

    The baseline is the season's mean viewer count, smoothed toward the episode bucket mean and the global mean.
    A linear regression then adjusts that baseline for the episode's position in the season and its rating.
    """
    episodes, metrics = materialize_with_metrics(
        episodes.select(
            "episode_id",
            "viewers",
            "season",
            "number",
            "ranking",
            when(~held_out, col("viewers")).alias("known"),
            shiftright("episode_id", EPISODE_BUCKET_BITS).alias("stretch"),
        ),
        mean=avg("known"),
    )
    baselines = episodes.withColumn("level", lit(metrics["mean"]).cast("double"))
    for group_key in ("stretch", "season"):
        group_stats = episodes.groupBy(group_key).agg(
            F.sum("known").alias("total"),
            F.count("known").alias("count"),
            F.max("episode_id").alias(f"{group_key}_end"),
        )
        # Use a leave-one-out mean so that training rows, like the rows to predict, exclude their own label.
        total = expr("nvl2(total, total - nvl(known, 0), 0)") + PRIOR_EPISODES * col(
            "level"
        )
        count = expr("nvl2(count, count - int(known IS NOT NULL), 0)") + PRIOR_EPISODES
        baselines = (
            lookup(baselines, group_stats, group_key, "left")
            .withColumn("level", total / count)
            .drop("total", "count")
        )

    multipliers = (
        "1",
        "int(number <=> 1)",
        "int(episode_id <=> season_end)",
        "if(number >= 1, ln(number), 2)",
        "if(ranking BETWEEN 1 AND 10, ranking, 8)",
    )
    features = [expr(f"level * {multiplier}") for multiplier in multipliers]
    estimate = fit_linear_regression(
        baselines.where("known IS NOT NULL"), features, col("known")
    )
    return baselines.where("known IS NULL").select(
        "episode_id",
        when(col("viewers").isNull(), "missing").otherwise("test").alias("split"),
        "viewers",
        when(estimate < 0, 0.0).otherwise(estimate).alias("estimate"),
    )
