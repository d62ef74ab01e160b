"""Product recommendations using item-to-item collaborative filtering with MinHash LSH.

In each LSH band, products are grouped by two MinHashes of their buyer sets. Two products share a group in a band with
probability equal to the squared Jaccard similarity of their buyers. A customer's purchases are counted per group, and
that count contributes to the score of every product in the group. This uses the full purchase history without
generating all pairs of a customer's purchases.

Each purchase's candidates are shuffled to the customer's partition as one array. The arrays are exploded, aggregated
and reduced to the top k within one task, so the many discarded candidates are never shuffled as individual rows.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_xor,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from reelyard.operators.concurrency import run_concurrently
from reelyard.operators.joins import (
    HOT_KEY_THRESHOLD,
    broadcast_if_small,
    lookup,
    repartition_for_fanout,
    union_all,
)
from reelyard.operators.lineage import stored, store_with_metrics
from reelyard.operators.ranking import add_row_numbers, top_k_per_group

# Bands are computed in blocks, each small enough for Spark's code generation.
NUM_BLOCKS = 8
BANDS_PER_BLOCK = 16

# Scores are fixed-point multiples of 1/SCORE_SCALE, so sums and ties don't depend on summation order.
SCORE_SCALE = 10**9

# Groups up to this size are expanded into per-product neighbor lists. Larger groups are joined once per customer.
LISTED_GROUP = 64

# Products with more buyers than this have their MinHashes computed across multiple tasks.
BUYERS_PER_TASK = 10_000


def recommend_products(
    order_lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    before: date,
    k: int = 5,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Recommend the top `k` unpurchased products to each known customer with a purchase before the cutoff date.

    Candidates of customers with more than `crowd` products are salted (`share`) for scoring. The result is unaffected.
    """
    distinct_purchases = stored(
        order_lines.where(col("orderdate") < before)
        .select("customerid", "prod_id")
        .distinct()
        .join(products, "prod_id", "left_semi")
    )
    history_sizes, metrics = store_with_metrics(
        distinct_purchases.groupBy("customerid")
        .agg(count("*").alias("size"))
        .join(customers, "customerid", "left_semi"),
        purchases=F.sum("size"),
    )
    purchase_history = stored(lookup(distinct_purchases, history_sizes, "customerid"))
    purchase_count = metrics["purchases"] or 0
    buyers = stored(purchase_history.groupBy("prod_id").count())
    members, popularity = run_concurrently(
        purchase_history.sparkSession,
        lambda: stored(build_product_groups(purchase_history, buyers, purchase_count)),
        lambda: stored(_rank_by_popularity(buyers, products, purchase_count)),
    )
    related, metrics = store_with_metrics(
        _find_related_products(members, buyers),
        offers=F.sum(col("count") * size("offers")),
    )
    candidates = _generate_candidates(
        purchase_history,
        history_sizes,
        related.drop("count"),
        members.where("NOT listed"),
        popularity,
        k,
        crowd,
    )
    scored = (
        repartition_for_fanout(
            candidates,
            "customerid",
            "share",
            expected_rows=(metrics["offers"] or 0) + purchase_count,
        )
        .select(
            "customerid",
            "share",
            "scores",
            posexplode("offers").alias("nth", "prod_id"),
        )
        .withColumn("score", get("scores", "nth"))
        .groupBy("customerid", "share", "prod_id")
        .agg(
            F.sum("score").alias("score"), bool_or(col("score").isNull()).alias("owned")
        )
        .where("NOT owned")
    )
    order_by = [desc("score"), "prod_id"]
    top_per_salt = top_k_per_group(scored, ["customerid", "share"], order_by, k).drop(
        "place"
    )
    return top_k_per_group(top_per_salt, ["customerid"], order_by, k).select(
        "customerid", "place", "prod_id"
    )


def build_product_groups(
    purchase_history: DataFrame, buyers: DataFrame, purchases: int
) -> DataFrame:
    """Build the model: one row (group, prod_id, weight, listed) per member of each MinHash group.

    `purchase_history` holds the distinct purchases (customerid, prod_id), with the customer's product count in `size`.
    `buyers` holds the buyer `count` per product.

    Buyers are weighted inversely to their product count, so one who buys everything doesn't make all products related.
    Identical groups from different bands are merged, and their weight is multiplied by the number of bands.
    """
    minhash_sql = "min(-size * ln((shiftrightunsigned(xxhash64(customerid, block, {}), 12) + 0.5D) / pow(2, 52)))"
    bands = [
        f"xxhash64({minhash_sql.format(2 * band)}, {minhash_sql.format(2 * band + 1)})"
        for band in range(BANDS_PER_BLOCK)
    ]

    def assign_groups(rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("block", explode(lit(list(range(NUM_BLOCKS)))))
            .groupBy("prod_id", "block")
            .agg(expr(f"array({', '.join(bands)}) AS groups"))
            .select("prod_id", explode("groups").alias("group"))
        )

    # Partial MinHash aggregates are much larger than their input rows, so only shuffle them for best sellers.
    best_sellers = buyers.where(col("count") > BUYERS_PER_TASK).select("prod_id")
    best_sellers = broadcast_if_small(best_sellers, purchases // BUYERS_PER_TASK)
    partitioned_purchases = [
        repartition_for_fanout(
            purchase_history.join(best_sellers, "prod_id", "left_anti"),
            "prod_id",
            expected_rows=purchases * NUM_BLOCKS,
        ),
        repartition_for_fanout(
            purchase_history.join(best_sellers, "prod_id", "left_semi"),
            "prod_id",
            "customerid",
        ),
    ]
    group_window = Window.partitionBy("group")
    membership_count = buyers.count() * NUM_BLOCKS * BANDS_PER_BLOCK
    members = stored(
        repartition_for_fanout(
            union_all(map(assign_groups, partitioned_purchases)),
            "group",
            expected_rows=membership_count,
        )
        .withColumns(
            {
                "size": count("*").over(group_window),
                "content": bit_xor(xxhash64("prod_id")).over(group_window),
            }
        )
        .where("size > 1")
    )
    weight_sql = (
        f"bigint(bands / sqrt(size) * {SCORE_SCALE // (NUM_BLOCKS * BANDS_PER_BLOCK)})"
    )
    group_weights = (
        members.groupBy("size", "content")
        .agg(F.min("group").alias("group"), expr("count(*) DIV size AS bands"))
        .selectExpr(
            "group", f"{weight_sql} AS weight", f"size <= {LISTED_GROUP} AS listed"
        )
    )
    return members.select("group", "prod_id").join(group_weights, "group")


def _rank_by_popularity(
    buyers: DataFrame, products: DataFrame, purchases: int
) -> DataFrame:
    """Rank all products by buyer count as (rank, offer, score), where the score is their share of all purchases."""
    counts = products.select("prod_id").join(buyers, "prod_id", "left").fillna(0)
    return add_row_numbers(counts, [desc("count"), "prod_id"], "rank").selectExpr(
        "rank",
        "prod_id AS offer",
        f"bigint(count / {purchases or 1} * {SCORE_SCALE}) AS score",
    )


def _find_related_products(members: DataFrame, buyers: DataFrame) -> DataFrame:
    """List each purchased product's neighbors in its `listed` groups, including the product itself with a null score."""
    groups = (
        members.where("listed")
        .groupBy("group", "weight")
        .agg(collect_list("prod_id").alias("offers"))
    )
    self_pairs = buyers.selectExpr(
        "prod_id", "array(prod_id) AS offers", "0L AS weight"
    )
    pairs = (
        groups.selectExpr("explode(offers) AS prod_id", "offers", "weight")
        .unionByName(self_pairs)
        .repartition("prod_id")
        .withColumn("offer", explode("offers"))
        .groupBy("prod_id", "offer")
        .agg(expr("sum(if(offer = prod_id, null, weight)) AS score"))
    )
    return _collect_score_arrays(pairs, "prod_id").join(buyers, "prod_id")


def _generate_candidates(
    purchase_history: DataFrame,
    history_sizes: DataFrame,
    related: DataFrame,
    large_groups: DataFrame,
    popularity: DataFrame,
    k: int,
    crowd: int,
) -> DataFrame:
    """Return all score contributions as (customerid, share, offers, scores). A null score marks a purchased product."""
    has_small_history = col("size") <= crowd

    def join_popular_products(sizes: DataFrame) -> DataFrame:
        """Join each row to the `size` + k most popular products, so k remain after excluding purchased ones."""
        rank_chunks = sizes.withColumn(
            "first", expr(f"explode(sequence(1L, size + {k}, {HOT_KEY_THRESHOLD}))")
        )
        ranks = expr(
            f"explode(sequence(first, least(first + {HOT_KEY_THRESHOLD - 1}, size + {k})))"
        )
        return rank_chunks.withColumn("rank", ranks).join(popularity, "rank")

    fallbacks = _collect_score_arrays(
        join_popular_products(
            history_sizes.where(has_small_history).select("size").distinct()
        ),
        "size",
    )
    array_candidates = [
        purchase_history.where(has_small_history).join(related, "prod_id"),
        history_sizes.join(broadcast_if_small(fallbacks, crowd * (crowd + k)), "size"),
    ]
    group_scores = (
        purchase_history.join(large_groups, "prod_id")
        .groupBy("customerid", "size", "group")
        .agg(F.sum("weight").alias("score"))
    )
    entries = inline(arrays_zip("offers", "scores")).alias("offer", "score")
    exploded_candidates = [
        purchase_history.where(~has_small_history)
        .join(related, "prod_id")
        .select("customerid", "size", entries),
        join_popular_products(history_sizes.where(~has_small_history)),
        group_scores.join(
            large_groups.selectExpr("group", "prod_id AS offer"), "group"
        ),
    ]
    salt_sql = f"int(pmod(xxhash64(offer), ceil(size / {max(crowd, 1)}))) AS share"
    return union_all(
        [
            df.selectExpr("customerid", "0 AS share", "offers", "scores")
            for df in array_candidates
        ]
        + [
            df.selectExpr(
                "customerid",
                salt_sql,
                "array(offer) AS offers",
                "array(score) AS scores",
            )
            for df in exploded_candidates
        ]
    )


def _collect_score_arrays(rows: DataFrame, key: str) -> DataFrame:
    """Collect each key's (offer, score) rows into two parallel arrays, sorted by score for better compression."""
    entries = sort_array(collect_list(struct("score", "offer"))).alias("entries")
    return (
        rows.groupBy(key)
        .agg(entries)
        .selectExpr(key, "entries.offer AS offers", "entries.score AS scores")
    )
