"""Exact top-k similarity join on shared features, avoiding a quadratic number of pairs for hot features.

Low-frequency features are joined directly, which gives a bounded number of pairs per row. Hot (`crowded`) features are
matched by profile instead: the set of such features an id has, with their counts. Targets that a probe cannot
distinguish tie on score and ties go to the smaller id, so only the first few per profile can reach the top k.

Probes that share the same longest posting list are assigned to one bucket (`team`), and each posting list is shuffled
to a bucket once. Pairs are then generated, scored, filtered to the top k and enriched within a single task, so the
pairs themselves are never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    desc,
    desc_nulls_first,
    exists,
    explode,
    expr,
    first,
    floor,
    get,
    greatest,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from reelyard.operators.joins import (
    HOT_KEY_THRESHOLD,
    ROWS_PER_TASK,
    broadcast_if_small,
    lookup,
    repartition_for_fanout,
    union_all,
)
from reelyard.operators.lineage import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)
from reelyard.operators.ranking import top_k_per_group

# Maximum number of features in a profile for which all subsets can be enumerated cheaply.
SHORT_PROFILE = 6

# Buckets with more pairs than this are split, so that each task gets several buckets and the load is balanced.
PAIRS_PER_BUCKET = ROWS_PER_TASK // 10

# Approximate number of array entries that use as much memory as one row.
ENTRIES_PER_ROW = 8

TARGET_PROFILES_TYPE = (
    "ARRAY<ARRAY<STRUCT<feature: BIGINT, count: BIGINT, harmful: BOOLEAN>>>"
)


def find_top_overlaps(
    probes: DataFrame,
    targets: DataFrame,
    k: int,
    crowd: int = HOT_KEY_THRESHOLD,
    details: DataFrame | None = None,
) -> DataFrame:
    """Return each probe's top `k` targets among those sharing a feature with it, as (probe, target, score, place).

    `probes` is (probe, feature, weight, own) and `targets` is (target, feature, count), all BIGINT, with one row
    per id and feature. The score is the sum of weight * count over shared features; weights may be negative. `own` is
    the target the probe belongs to, whose counts are reduced by one for that probe. Both inputs should be materialized.

    If `details` (one row per `feature`) is given, each pair also gets a `shared` array sorted by feature. Each entry
    holds the `feature`, its details, any extra columns of `probes` and the `count` used in the score.
    """
    features, metrics = materialize_with_metrics(
        _classify_features(probes, targets, crowd),
        crowded=count_if("crowded"),
        pairs=expr(f"sum(probes * if(crowded, least(targets, {k + 1}), targets))"),
    )
    pairs = metrics["pairs"] or 0
    extra_cols = probes.drop("probe", "feature", "weight", "own").columns
    probe_struct = struct("probe", "own", "weight", "wants", *extra_cols)
    if metrics["crowded"]:
        candidates = _get_skew_aware_candidates(
            probes, targets, features, details, probe_struct, pairs, k
        )
    else:
        bucketed_probes = _assign_probe_buckets(
            probes, features, pairs, special=lit(False)
        )
        candidates = _get_direct_candidates(
            bucketed_probes, targets, features, details, probe_struct, pairs
        )
        candidates = candidates.withColumn("has", lit(None).cast(TARGET_PROFILES_TYPE))
    metadata = struct(
        "feature",
        *([] if details is None else details.drop("feature").columns + extra_cols),
    )
    top_pairs = _winners(
        repartition_for_fanout(candidates, "team", expected_rows=pairs), metadata, k
    )
    # Including `team` in the keys lets the remaining steps reuse the existing partitioning and avoid a shuffle.
    pair_cols = ["probe", "target", "score", "place", "team"]
    if details is None:
        return top_pairs.where("place > 0").select(*pair_cols).distinct().drop("team")
    shared_features = expr(
        "inline(array_append(coalesce(profile.shared, array()), struct(feature, count)))"
    )
    return (
        top_pairs.select(*pair_cols, "note", shared_features)
        .where("feature IS NOT NULL")
        .distinct()
        .withColumn(
            "note",
            first("note", ignorenulls=True).over(
                Window.partitionBy("probe", "feature", "team")
            ),
        )
        .where("place > 0")
        .groupBy(*pair_cols)
        .agg(sort_array(collect_list(struct("note.*", "count"))).alias("shared"))
        .drop("team")
    )


def _winners(offers: DataFrame, metadata: Column, k: int) -> DataFrame:
    """Return each probe's top `k` pairs, one row per candidate match, plus a `metadata` row per feature at place 0.

    Metadata (`note`) is kept in separate rows with a null target to avoid copying its text into discarded pairs.
    """
    is_own_target = coalesce(col("target") == col("own"), lit(False))
    adjusted_count = get("counts", "nth") - is_own_target.cast("bigint")
    pair_window = Window.partitionBy("probe", "target", "team")
    score = F.sum(col("weight") * col("count")).over(pair_window) + coalesce(
        col("profile.score"), lit(0)
    )
    rank_window = Window.partitionBy("probe", "team").orderBy(
        desc_nulls_first("score"), "target"
    )
    return (
        offers.select("*", inline("members"))
        .withColumn(
            "profiles",
            when(col("wants").isNotNull(), transform("has", _match_profiles)),
        )
        .select(
            "*",
            expr(
                "posexplode(array_append(coalesce(targets, array()), bigint(null))) AS (nth, target)"
            ),
        )
        .where(~is_own_target | (adjusted_count > 0))
        .select(
            "team",
            "probe",
            "target",
            "feature",
            "weight",
            adjusted_count.alias("count"),
            when(~is_own_target, get("profiles", "nth")).alias("profile"),
            when(col("target").isNull(), metadata).alias("note"),
        )
        .withColumn("score", score)
        .withColumn("place", dense_rank().over(rank_window))
        .where(col("place") <= k + 1)
        .withColumn("place", col("place") - 1)
    )


def _classify_features(probes: DataFrame, targets: DataFrame, crowd: int) -> DataFrame:
    """Flag probe features as hot (`crowded`) or negatively weighted (`harmful`). Profiles include both kinds."""
    return (
        union_all(
            [
                probes.selectExpr("feature", "weight"),
                targets.selectExpr("feature", "bigint(null) AS weight"),
            ]
        )
        .groupBy("feature")
        .agg(
            count("weight").alias("probes"),
            count_if(col("weight").isNull()).alias("targets"),
            (F.min("weight") < 0).alias("harmful"),
        )
        .where("probes > 0")
        .withColumn("crowded", greatest("probes", "targets") > crowd)
    )


def _assign_probe_buckets(
    probes: DataFrame, features: DataFrame, pairs: int, special: Column
) -> DataFrame:
    """Add each probe's bucket (`team`) and, if any of its features match `special`, its profile (`wants`).

    Bucketing only affects where work runs and how often a posting list is shuffled, never the result.
    """
    feature_sizes = features.select(
        "feature",
        "harmful",
        when(~special, greatest("probes", "targets")).alias("size"),
    )
    is_regular = col("size").isNotNull()
    probe_window = Window.partitionBy("probe")
    longest_list = F.max(when(is_regular, struct("size", "feature"))).over(probe_window)
    num_salts = (
        floor(
            F.sum("size").over(probe_window) * longest_list["size"] / PAIRS_PER_BUCKET
        )
        + 1
    )
    bucket = F.hash(
        longest_list["feature"],
        coalesce(pmod(F.hash("probe"), num_salts), col("probe")),
    )
    probe_profile = sort_array(
        collect_list(when(~is_regular, struct("feature", "weight", "harmful"))).over(
            probe_window
        )
    )
    return (
        repartition_for_fanout(
            lookup(probes, feature_sizes, "feature"),
            "probe",
            expected_rows=pairs // ENTRIES_PER_ROW,
        )
        .select(*probes.columns, bucket.alias("team"), probe_profile.alias("wants"))
        .withColumn("wants", when(size("wants") > 0, col("wants")))
    )


def _get_direct_candidates(
    bucketed_probes: DataFrame,
    targets: DataFrame,
    features: DataFrame,
    details: DataFrame | None,
    probe_struct: Column,
    pairs: int,
) -> DataFrame:
    """Return one row per bucket and feature, listing the probes (`members`) and `targets` that have the feature.

    Each row also includes the targets' `counts` and, if present in the input, their profiles (`has`).
    """
    aliases = {"target": "targets", "count": "counts"}
    fields = targets.drop("feature").columns
    posting_lists = (
        targets.join(features, "feature", "left_semi")
        .groupBy("feature")
        .agg(sort_array(collect_list(struct(*fields))).alias("holders"))
        .select(
            "feature",
            *(
                col("holders")[field].alias(aliases.get(field, field))
                for field in fields
            ),
        )
    )
    return (
        repartition_for_fanout(
            bucketed_probes, "feature", expected_rows=pairs // ENTRIES_PER_ROW
        )
        .groupBy("feature", "team")
        .agg(collect_list(probe_struct).alias("members"))
        .join(_join_feature_details(posting_lists, details), "feature")
    )


def _get_skew_aware_candidates(
    probes: DataFrame,
    targets: DataFrame,
    features: DataFrame,
    details: DataFrame | None,
    probe_struct: Column,
    pairs: int,
    k: int,
) -> DataFrame:
    """Return each probe's candidates: targets sharing a regular feature, its own target and its top profile matches.

    Regular (non-profile) features never lower a score, so any other target is outranked by at least `k` candidates.
    """
    is_profile_feature = col("crowded") | col("harmful")
    profile_features = broadcast_if_small(
        *materialize_with_count(
            features.where(is_profile_feature).select("feature", "harmful")
        )
    )
    target_entries = targets.join(profile_features, "feature")
    target_profiles, metrics = materialize_with_metrics(
        target_entries.groupBy("target").agg(
            sort_array(collect_list(struct("feature", "count", "harmful"))).alias("has")
        ),
        entries=F.sum(size("has")),
    )
    bucketed_probes = materialize(
        _assign_probe_buckets(probes, features, pairs, is_profile_feature)
    )
    # A profile entry is about the size of two rows with two numeric columns each.
    targets_with_profiles = targets.join(
        broadcast_if_small(target_profiles, 2 * (metrics["entries"] or 0)),
        "target",
        "left",
    )
    regular_inputs = (
        df.join(profile_features, "feature", "left_anti")
        for df in (bucketed_probes, targets_with_profiles)
    )
    direct_candidates = _get_direct_candidates(
        *regular_inputs, features, details, probe_struct, pairs
    ).withColumn(
        "has",
        when(exists("members", lambda member: member["wants"].isNotNull()), col("has")),
    )
    probe_entries = materialize(
        bucketed_probes.join(profile_features, "feature", "left_semi")
    )
    own_targets = target_entries.where("count > 1").selectExpr(
        "target AS own", "feature", "array(target) AS targets", "array(count) AS counts"
    )
    own_candidates = _join_feature_details(
        probe_entries.drop("wants").join(own_targets, ["own", "feature"], "left"),
        details,
    )
    probe_profiles = probe_entries.select("probe", "own", "team", "wants").distinct()
    distinct_profiles = materialize(
        probe_profiles.groupBy("wants").agg(F.min("probe").alias("profile"))
    )
    # Take k + 1 targets, since the probe's own target may be among them.
    top_targets = (
        _top_targets_by_profile(distinct_profiles, target_profiles, k + 1)
        .join(target_profiles, "target")
        .groupBy("profile")
        .agg(
            collect_list(
                struct("target", lit(0).cast("bigint").alias("count"), "has")
            ).alias("best")
        )
        .selectExpr(
            "profile",
            "0L AS weight",
            "best.target AS targets",
            "best.count AS counts",
            "best.has AS has",
        )
    )
    profile_candidates = lookup(
        probe_profiles.join(distinct_profiles, "wants"), top_targets, "profile"
    )
    per_probe_candidates = own_candidates.unionByName(
        profile_candidates, allowMissingColumns=True
    ).withColumn("members", array(probe_struct))
    return direct_candidates.unionByName(
        per_probe_candidates.select(*direct_candidates.columns)
    )


def _join_feature_details(rows: DataFrame, details: DataFrame | None) -> DataFrame:
    return rows if details is None else lookup(rows, details, "feature", "left")


def _top_targets_by_profile(probes: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """Return the top `k` targets for each probe `profile`.

    Short profiles are joined on their feature subsets, at a cost linear in the number of profiles. Pairs involving a
    long profile fall back to a plain join on feature, with identical profiles grouped together.
    """
    targets, metrics = materialize_with_metrics(
        top_k_per_group(targets, ["has"], ["target"], k).select("target", "has"),
        entries=F.sum(size("has")),
    )
    is_short_probe, is_short_target = (
        size(profile_col) <= SHORT_PROFILE for profile_col in ("wants", "has")
    )

    def match_by_feature(probes_df: DataFrame, targets_df: DataFrame) -> DataFrame:
        target_entries = broadcast_if_small(
            targets_df.select("target", inline("has")), metrics["entries"] or 0
        )
        return (
            repartition_for_fanout(probes_df, "profile")
            .select("profile", inline("wants"))
            .join(target_entries, "feature")
            .groupBy("profile", "target")
            .agg(F.sum(col("weight") * col("count")).alias("crowded_part"))
        )

    scored_pairs = [
        _match_by_subset(
            probes.where(is_short_probe), targets.where(is_short_target), k
        ),
        match_by_feature(probes.where(~is_short_probe), targets),
        match_by_feature(probes.where(is_short_probe), targets.where(~is_short_target)),
    ]
    return top_k_per_group(
        union_all(scored_pairs), ["profile"], [desc("crowded_part"), "target"], k
    ).drop("place")


def _match_by_subset(probes: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """Join probes to targets on each feature subset, keeping the first `k` targets that are equivalent on it.

    A target pruned from the subset of all features it shares with a probe is outranked by those `k`. Smaller subsets
    still account for every negatively weighted feature, so they never overestimate a target's score.
    """
    projected_profile = F.filter(
        "has",
        lambda entry: entry["harmful"] | array_contains("shared", entry["feature"]),
    )
    top_targets = (
        top_k_per_group(
            _explode_subsets(targets, "has").withColumn("has", projected_profile),
            ["shared", "has"],
            ["target"],
            k,
        )
        .groupBy("shared", "has")
        .agg(collect_list("target").alias("targets"))
    )
    return (
        repartition_for_fanout(_explode_subsets(probes, "wants"), "shared")
        .join(top_targets, "shared")
        .select("profile", "targets", _profile_score(col("has")).alias("crowded_part"))
        .withColumn("target", explode("targets"))
        .groupBy("profile", "target")
        .agg(F.max("crowded_part").alias("crowded_part"))
    )


def _explode_subsets(rows: DataFrame, profile_col: str) -> DataFrame:
    """Return one row per non-empty subset (`shared`) of the profile's features."""
    masks = expr(f"explode(sequence(1, shiftleft(1, size({profile_col})) - 1))")
    subset = expr(
        f"filter({profile_col}.feature, (feature, place) -> getbit(mask, place) = 1)"
    )
    return rows.withColumn("mask", masks).withColumn("shared", subset).drop("mask")


def _match_profiles(has: Column) -> Column:
    """Return the `score` and `shared` entries of the target profile `has` against the probe profile `wants`."""
    matched_entries = F.filter(
        has, lambda entry: array_contains(col("wants")["feature"], entry["feature"])
    )
    shared_entries = transform(
        matched_entries, lambda entry: entry.dropFields("harmful")
    )
    return struct(_profile_score(has).alias("score"), shared_entries.alias("shared"))


def _profile_score(has: Column) -> Column:
    """Return the score contribution of the profiles `wants` and `has`, or null if either is null."""

    def add_feature_score(acc: Column, probe_entry: Column) -> Column:
        position = array_position(has["feature"], probe_entry["feature"]).cast("int")
        return acc + probe_entry["weight"] * coalesce(
            get(has, position - 1)["count"], lit(0)
        )

    return when(
        has.isNotNull(), aggregate("wants", lit(0).cast("bigint"), add_feature_score)
    )
