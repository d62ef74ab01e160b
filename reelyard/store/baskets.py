"""Market basket analysis. A basket is the set of distinct catalogue products in one order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
)

from reelyard.operators.concurrency import run_concurrently
from reelyard.operators.joins import HOT_KEY_THRESHOLD, lookup
from reelyard.operators.lineage import materialize, materialize_with_metrics
from reelyard.operators.ranking import top_k_per_group


def find_bought_together(
    order_lines: DataFrame,
    products: DataFrame,
    k: int = 5,
    min_shared_orders: int = 2,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return each product's top `k` matches by Jaccard similarity, among pairs with at least `min_shared_orders`.

    Baskets of up to `crowd` products are exploded into pairs. Larger baskets count equally, but are handled through
    an inverted index from each product to the large baskets that contain it.
    """
    items = order_lines.select("orderid", "prod_id").distinct()
    items = materialize(
        lookup(items, products.select("prod_id"), "prod_id", "left_semi")
    )
    is_large = col("count") > crowd
    (basket_sizes, metrics), product_counts = run_concurrently(
        items.sparkSession,
        lambda: materialize_with_metrics(
            items.groupBy("orderid").count(),
            baskets=count("*"),
            large=count_if(is_large),
        ),
        lambda: materialize(items.groupBy("prod_id").agg(count("*").alias("baskets"))),
    )
    if metrics["large"]:
        pairs = _count_pairs_skew_aware(
            items,
            basket_sizes.where(is_large).select("orderid"),
            product_counts,
            k,
            min_shared_orders,
        )
    else:
        pairs = _count_product_pairs(items)
    scored_pairs = (
        pairs.where(col("shared_orders") >= min_shared_orders)
        .transform(lookup, product_counts.toDF("prod_id", "own"), "prod_id")
        .transform(lookup, product_counts.toDF("other_id", "others"), "other_id")
        .withColumn(
            "similarity", expr("shared_orders / (own + others - shared_orders)")
        )
    )
    return top_k_per_group(
        scored_pairs, ["prod_id"], [desc("similarity"), "other_id"], k
    ).selectExpr(
        "prod_id",
        "place",
        "other_id",
        "shared_orders",
        "similarity",
        "shared_orders / own AS confidence",
        f"shared_orders * {metrics['baskets']}D / (double(own) * others) AS lift",
    )


def _count_product_pairs(items: DataFrame) -> DataFrame:
    subsequent_items = expr("slice(basket, place + 2, size(basket))")
    return (
        items.groupBy("orderid")
        .agg(sort_array(collect_list("prod_id")).alias("basket"))
        .select("basket", posexplode("basket").alias("place", "low"))
        .select("low", explode(subsequent_items).alias("high"))
        .groupBy("low", "high")
        .agg(count("*").alias("shared_orders"))
        .selectExpr(
            "stack(2, low, high, high, low) AS (prod_id, other_id)", "shared_orders"
        )
    )


def _count_pairs_skew_aware(
    items: DataFrame,
    large_baskets: DataFrame,
    product_counts: DataFrame,
    k: int,
    min_shared_orders: int,
) -> DataFrame:
    """Count co-occurrences for all pairs that share a small basket and top candidates that share only large ones.

    Products in the same set of large baskets have identical co-occurrence counts in those baskets, so only the
    `k + 1` least frequent in each group are candidates for another product's top `k`.
    """
    order_ids = sort_array(collect_list("orderid")).alias("large")
    inverted_index = materialize(
        lookup(items, large_baskets, "orderid")
        .groupBy("prod_id")
        .agg(order_ids)
        .join(product_counts, "prod_id")
    )
    product_groups = materialize(
        top_k_per_group(inverted_index, ["large"], ["baskets", "prod_id"], k + 1)
        .groupBy("large")
        .agg(F.min("prod_id").alias("kind"), collect_list("prod_id").alias("rarest"))
    )
    group_baskets = product_groups.where(size("large") >= min_shared_orders).select(
        explode("large").alias("orderid"), "kind"
    )
    candidates = (
        group_baskets.join(group_baskets.toDF("orderid", "other_kind"), "orderid")
        .groupBy("kind", "other_kind")
        .count()
        .where(col("count") >= min_shared_orders)
        .join(
            product_groups.selectExpr(
                "kind AS other_kind", "explode(rarest) AS other_id"
            ),
            "other_kind",
        )
    )
    large_basket_pairs = (
        lookup(inverted_index, product_groups, "large")
        .join(candidates, "kind")
        .where("prod_id != other_id")
    )
    shared_large_count = coalesce(
        array_size(array_intersect("large", "other_large")), lit(0)
    )
    return (
        _count_product_pairs(lookup(items, large_baskets, "orderid", "left_anti"))
        .unionByName(
            large_basket_pairs.selectExpr("prod_id", "other_id", "0L AS shared_orders")
        )
        .groupBy("prod_id", "other_id")
        .agg(F.sum("shared_orders").alias("in_small"))
        .join(inverted_index, "prod_id", "left")
        .join(
            inverted_index.selectExpr("prod_id AS other_id", "large AS other_large"),
            "other_id",
            "left",
        )
        .select(
            "prod_id",
            "other_id",
            (col("in_small") + shared_large_count).alias("shared_orders"),
        )
    )
