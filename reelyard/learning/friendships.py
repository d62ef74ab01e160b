"""Link prediction: recommend new friends from among the users that a user does not follow yet.

A pair (src, dst) is `close` if dst follows src, or if a two-hop path connects them in either direction. Close pairs are
scored on their connections and both profiles, regardless of the intermediate user's degree. Fallback candidates are
scored on follower count alone. That ranking is global, so it is computed once, and each user takes only as many top
rows as are needed to fill their recommendations after excluding existing friends.

Pairs connected through a hub (a user with high in-degree and out-degree) are not fully enumerated. Users with the same
hubs and the same profile rank the hubs' neighbors identically, so they also share a single ranked list.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from reelyard.learning.linear import fit_logistic_regression
from reelyard.operators.concurrency import run_concurrently
from reelyard.operators.joins import (
    HOT_KEY_THRESHOLD,
    flagged,
    lookup,
    repartition_for_fanout,
    get_parallelism,
    union_all,
)
from reelyard.operators.lineage import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)
from reelyard.operators.ranking import add_row_numbers, top_k_per_group

# One in this many edges is held out as a positive training label.
LABEL_SPLIT_MODULUS = 5
MIN_TRAINING_USERS = 100
# Candidate lists longer than this are split across multiple tasks for scoring.
BLOCK_ROWS = 500

TRAITS = ("nationality", "age", "topico_fav", "ep_fav")
PAIR_FEATURES = (
    "ln(1 + onward)",
    "ln(1 + backward)",
    "names_me",
    "ln(1 + them.friends)",
    "int(nvl(me.nationality = them.nationality, false))",
    "least(nvl(abs(me.age - them.age), 10), 20)",
    "int(nvl(me.topico_fav = them.topico_fav, false))",
    "nvl(ln(1 + abs(me.ep_fav - them.ep_fav)), 5)",
)
FEATURES = (
    "close",
    "ln(1 + them.followers)",
    *(f"if(close, {feature}, 0)" for feature in PAIR_FEATURES),
)


def predict_friendships(
    users: DataFrame,
    edges: DataFrame,
    k: int = 4,
    training_users: int = 200_000,
    max_follow_backs: int = 1,
    crowd: int = HOT_KEY_THRESHOLD,
    max_training_walks: int = 10_000_000,
) -> DataFrame:
    """Predict each user's `k` most likely new friends from user profiles and friendship edges (src, dst).

    Some edges are held out, and a logistic regression is trained to distinguish them from other candidates using the
    remaining graph. Training uses all candidates of up to roughly `training_users` users. The sample shrinks, down to
    `MIN_TRAINING_USERS`, if it has more than `max_training_walks` two-hop walks. The model then scores every user's
    candidates. Users already know their followers, so only the top `max_follow_backs` can outrank other candidates.

    `crowd` is the degree threshold for hubs. It only controls which work is shared and does not affect the result.
    """
    (users, user_count), edges = run_concurrently(
        users.sparkSession,
        lambda: materialize_with_count(users.select("user_id", *TRAITS)),
        lambda: materialize(edges.where("src != dst")),
    )

    def fit_model() -> Column:
        observed_edges = edges.where(
            pmod(xxhash64("src", "dst"), lit(LABEL_SPLIT_MODULUS)) != 0
        )
        profiles, metrics = materialize_with_metrics(
            _build_profiles(users, observed_edges),
            walks=F.sum(2.0 * col("friends") * col("followers")),
        )
        user_budget = max(
            user_count * max_training_walks / (metrics["walks"] or 1),
            MIN_TRAINING_USERS,
        )
        is_training_user = pmod(xxhash64("src"), lit(max(user_count, 1))) < min(
            training_users, user_budget
        )
        nearby_pairs = _find_nearby_pairs(
            _steps(observed_edges, "src", "via").where(is_training_user),
            observed_edges,
            is_training_user,
        )
        training = flagged(
            _generate_candidates(
                nearby_pairs, observed_edges, profiles, is_training_user, k
            ),
            edges,
            "befriended",
        )
        # Collapse identical training examples into one row, weighted by their count.
        weighted_examples = training.groupBy(
            *training.drop("src", "dst").columns
        ).count()
        return fit_logistic_regression(
            weighted_examples,
            list(map(expr, FEATURES)),
            col("befriended"),
            col("count").cast("double"),
        )

    is_hub = least("friends", "followers") > crowd
    include_all = lit(True)
    probability, (profiles, metrics) = run_concurrently(
        users.sparkSession,
        fit_model,
        lambda: materialize_with_metrics(
            _build_profiles(users, edges), hubs=count_if(is_hub)
        ),
    )
    hubs = profiles.where(is_hub).selectExpr("user_id AS via")
    first_hops = _steps(edges, "src", "via")
    nearby_pairs = _find_nearby_pairs(
        first_hops.join(hubs, "via", "left_anti"), edges, include_all
    )
    if metrics["hubs"]:
        nearby_pairs = _with_hub_connections(
            materialize(nearby_pairs),
            first_hops.join(hubs, "via"),
            edges,
            profiles,
            probability,
            k,
        )
    candidates = _generate_candidates(nearby_pairs, edges, profiles, include_all, k)
    scored = candidates.groupBy("src", "dst").agg(
        F.max(probability).alias("chance"), F.max("names_me").alias("names_me")
    )
    order_by = [desc("chance"), "dst"]
    scored = top_k_per_group(scored, ["src", "names_me"], order_by, k, "nth")
    is_excess_follow_back = (col("names_me") > 0) & (col("nth") > max_follow_backs)
    return top_k_per_group(
        scored, ["src"], [is_excess_follow_back, *order_by], k
    ).selectExpr("src AS user_id", "place", "dst AS suggested_id")


def _build_profiles(users: DataFrame, edges: DataFrame) -> DataFrame:
    degrees = (
        edges.selectExpr("stack(2, src, 1, 0, dst, 0, 1) AS (user_id, names, is_named)")
        .groupBy("user_id")
        .agg(F.sum("names").alias("friends"), F.sum("is_named").alias("followers"))
    )
    return users.join(degrees, "user_id", "left").fillna({"friends": 0, "followers": 0})


def _with_src_profile(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    return lookup(
        rows, profiles.select("user_id", struct(*TRAITS)).toDF("src", "me"), "src"
    )


def _with_dst_profile(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    dst_profile = struct(*TRAITS, "friends", "followers")
    return lookup(
        rows, profiles.select("user_id", dst_profile).toDF("dst", "them"), "dst"
    )


def _generate_candidates(
    nearby_pairs: DataFrame,
    edges: DataFrame,
    profiles: DataFrame,
    src_filter: Column,
    k: int,
) -> DataFrame:
    """Generate candidate new edges (src, dst) for users matching `src_filter`, with the profiles `me` and `them`."""
    return (
        nearby_pairs.unionByName(_get_fallback_pairs(profiles, src_filter, k), True)
        .fillna({"close": False, "names_me": 0})
        .where("src != dst")
        .join(edges, ["src", "dst"], "left_anti")
        .transform(_with_src_profile, profiles)
        .transform(_with_dst_profile, profiles)
    )


def _steps(edges: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Expand each edge into a forward and a reverse hop, with the direction in `tie`."""
    return edges.selectExpr(
        f"stack(2, 'onward', src, dst, 'backward', dst, src) AS (tie, {start_col}, {end_col})"
    )


def _count_connections(connections: DataFrame, group_key: str) -> DataFrame:
    counts = (
        count_if(col("tie") == tie_type).alias(tie_type)
        for tie_type in ("onward", "backward", "names_me")
    )
    return connections.groupBy(group_key, "dst").agg(*counts, lit(True).alias("close"))


def _find_nearby_pairs(
    first_hops: DataFrame, edges: DataFrame, src_filter: Column
) -> DataFrame:
    two_hop_paths = first_hops.join(_steps(edges, "via", "dst"), ["tie", "via"]).drop(
        "via"
    )
    followers = edges.selectExpr("'names_me' AS tie", "dst AS src", "src AS dst").where(
        src_filter
    )
    return _count_connections(two_hop_paths.unionByName(followers), "src")


def _with_hub_connections(
    nearby_pairs: DataFrame,
    hub_hops: DataFrame,
    edges: DataFrame,
    profiles: DataFrame,
    probability: Column,
    k: int,
) -> DataFrame:
    """Add hub connection counts to `nearby_pairs`, and append the hub-only pairs that could rank in the top `k`.

    Users with the same hops to hubs are grouped into a `circle`, whose connections are counted once.
    """
    hub_signature = sort_array(collect_list(struct("tie", "via"))).alias("steps")
    members = materialize(hub_hops.groupBy("src").agg(hub_signature))
    hub_groups = members.groupBy("steps").agg(F.min("src").alias("circle"))
    members = lookup(members, hub_groups, "steps").drop("steps")
    hub_paths = hub_groups.select("circle", inline("steps")).join(
        _steps(edges, "via", "dst"), ["tie", "via"]
    )
    hub_connections = materialize(_count_connections(hub_paths, "circle"))

    extra_counts = hub_connections.selectExpr(
        "circle", "dst", "struct(onward, backward) AS more"
    )
    updated_pairs = (
        lookup(nearby_pairs, members, "src", "left")
        .join(extra_counts, ["circle", "dst"], "left")
        .withColumns(
            {
                tie_type: expr(f"{tie_type} + nvl(more.{tie_type}, 0)")
                for tie_type in ("onward", "backward")
            }
        )
    )

    # Over-fetch from the shared list, since the user, their friends and their existing nearby pairs are filtered out.
    exclusions = union_all(
        pairs.select("src") for pairs in (nearby_pairs, edges, members)
    )
    depths = exclusions.groupBy("src").agg((count("*") + k).alias("depth"))
    member_profiles = materialize(
        _with_src_profile(members.join(depths, "src"), profiles)
    )
    lists = member_profiles.groupBy("circle", "me").agg(
        F.min("src").alias("list"), F.max("depth").alias("depth")
    )
    hub_only_pairs = (
        lookup(member_profiles, lists.drop("depth"), ["circle", "me"])
        .select("src", "list", explode(sequence(lit(1), "depth")).alias("rank"))
        .join(
            _get_top_candidates_per_list(
                lists, _with_dst_profile(hub_connections, profiles), probability
            ),
            ["list", "rank"],
        )
        .join(nearby_pairs, ["src", "dst"], "left_anti")
    )
    return union_all(
        pairs.select(*nearby_pairs.columns) for pairs in (updated_pairs, hub_only_pairs)
    )


def _get_top_candidates_per_list(
    lists: DataFrame, hub_connections: DataFrame, probability: Column
) -> DataFrame:
    """For each `list` (circle, me, depth), return the top `depth` candidates connected to its circle, with their `rank`.

    A candidate outranked by `depth` sampled candidates cannot be in the top `depth`, so it is pruned before the sort.
    """
    num_blocks = least(
        ceil(count("*") / BLOCK_ROWS), lit(get_parallelism(lists.sparkSession))
    )
    sizes = hub_connections.groupBy("circle").agg(
        count("*").alias("size"), num_blocks.alias("blocks")
    )
    lists = materialize(lookup(lists, sizes, "circle"))
    # Candidates with identical features have the same probability, so they always rank in id order.
    candidates = add_row_numbers(
        hub_connections, ["dst"], "nth", keys=["circle", "onward", "backward", "them"]
    )
    max_depths = lists.groupBy("circle", "blocks").agg(F.max("depth").alias("deepest"))
    candidates = materialize(
        lookup(candidates, max_depths, "circle")
        .where("nth <= deepest")
        .withColumn("block", pmod(xxhash64("dst"), "blocks"))
        .drop("blocks", "deepest")
    )
    sort_key = struct((-probability).alias("doubt"), "dst")
    join_keys = ["circle", "block"]

    def rank_candidates(target_lists: DataFrame, predicate: Column) -> DataFrame:
        target_lists = target_lists.withColumn(
            "block", explode(sequence(lit(0), col("blocks") - 1))
        )
        return (
            repartition_for_fanout(target_lists, *join_keys)
            .join(repartition_for_fanout(candidates, *join_keys), join_keys)
            .where((col("nth") <= col("depth")) & predicate)
            .select(
                "list",
                "depth",
                "dst",
                "onward",
                "backward",
                "names_me",
                "close",
                sort_key.alias("standing"),
            )
            .withColumn(
                "rank",
                row_number().over(Window.partitionBy("list").orderBy("standing")),
            )
        )

    sample = rank_candidates(
        lists, expr("pmod(xxhash64(list, dst), size) < sqrt(size * depth)")
    )
    cutoffs = sample.where("rank = depth").selectExpr("list", "standing AS bar")
    within_cutoff = col("bar").isNull() | (sort_key <= col("bar"))
    return rank_candidates(
        materialize(lists.join(cutoffs, "list", "left")), within_cutoff
    ).where("rank <= depth")


def _get_fallback_pairs(profiles: DataFrame, src_filter: Column, k: int) -> DataFrame:
    """Pair each user matching `src_filter` with enough of the most-followed users to yield `k` new candidates."""
    ranked_users = add_row_numbers(
        profiles.selectExpr("user_id AS dst", "followers"),
        [desc("followers"), "dst"],
        "rank",
    )
    ranks = explode(sequence(lit(1), col("friends") + 1 + k))
    return (
        profiles.withColumnRenamed("user_id", "src")
        .where(src_filter)
        .select("src", ranks.alias("rank"))
        .join(ranked_users, "rank")
        .select("src", "dst")
    )
