"""Friend suggestions based on similar users two to four hops away.

A candidate matches a user on background (same nationality, and the same age or exactly three years older) or on taste
(same favourite topic, episode and character). Both are equality conditions, so they can be used as join keys in a
meet-in-the-middle search: trail prefixes carrying the user's traits are joined to suffixes carrying the candidate's,
so long trails that don't match are never built. Trails are split at the second hop or at the first hub they reach.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, dense_rank, explode, expr, lit, sequence

from reelyard.graph.friends import build_friend_edges
from reelyard.graph.model import Graph
from reelyard.operators.hubs import Hubs
from reelyard.operators.joins import HOT_KEY_THRESHOLD, lookup, union_all
from reelyard.operators.lineage import materialize, materialize_all
from reelyard.operators.ranking import add_row_numbers, top_k_per_group
from reelyard.operators.trails import leaving

AGE_OFFSET_YEARS = 3
MAX_HOPS = 4


def suggest_friends(
    graph: Graph,
    k: int = 4,
    user_ids: Sequence[int] | None = None,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return the endpoints of each user's top `k` matching trails, ordered by length and then by id.

    Each row represents a trail, so a suggestion may be repeated, an existing friend, or the user themselves.
    """
    hubs, traits = _build_network_and_traits(graph, crowd)
    query_traits = _get_query_traits(traits, user_ids)
    candidate_traits = _get_candidate_traits(traits)
    trail_dfs = [
        _find_trails_by_second_hop(
            leaving(hubs.ordinary, user_ids),
            hubs.ordinary,
            query_traits,
            candidate_traits,
            k,
        )
    ]
    if hubs.count:
        # Trails that start at a hub may use any edge. This is cheap because the hubs have few query traits in total.
        hub_query_traits = materialize(
            query_traits.join(hubs.nodes.toDF("user_id"), "user_id")
        )
        hub_candidate_traits = candidate_traits.join(
            hub_query_traits, "trait", "left_semi"
        )
        trail_dfs.append(
            _find_trails_by_second_hop(
                leaving(hubs.edges, hubs.nodes),
                hubs.edges,
                hub_query_traits,
                hub_candidate_traits,
                k,
            )
        )
        trail_dfs.append(
            _find_trails_by_first_hub(hubs, query_traits, candidate_traits, k)
        )
    # A trail that matches on both background and taste appears twice; dense_rank gives both rows a single rank.
    rank = dense_rank().over(
        Window.partitionBy("user_id").orderBy("hops", "end", "path")
    )
    return (
        union_all(trail_dfs)
        .select(
            "user_id", rank.alias("place"), col("end").alias("suggested_id"), "hops"
        )
        .where(col("place") <= k)
        .distinct()
    )


def suggest_new_friends(
    graph: Graph,
    k: int = 4,
    user_ids: Sequence[int] | None = None,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return each user's `k` nearest similar users, excluding the user and their existing friends.

    At equal distance, candidates who match on both background and taste rank first.
    """
    hubs, traits = _build_network_and_traits(graph, crowd)
    edges = hubs.ordinary
    prefixes = (
        _build_two_hop_walks(leaving(edges, user_ids), edges).drop("second").distinct()
    )
    suffix_dfs = [
        edges.selectExpr("dst AS mid", "dst AS end", "2 AS hops"),
        edges.selectExpr("src AS mid", "dst AS end", "3 AS hops"),
        _build_two_hop_walks(edges, edges).selectExpr(
            "user_id AS mid", "mid AS end", "4 AS hops"
        ),
    ]
    suffixes = (
        union_all(suffix_dfs)
        .groupBy("mid", "end")
        .agg(F.min("hops").alias("hops"))
        .join(_get_candidate_traits(traits), "end")
    )
    match_dfs = [
        prefixes.join(_get_query_traits(traits, user_ids), "user_id")
        .join(suffixes, ["mid", "trait"])
        .drop("mid")
    ]
    if hubs.count:
        match_dfs.append(_find_nearest_via_hubs(hubs, traits, user_ids, k))
    candidates = (
        union_all(match_dfs)
        .where("user_id != end")
        .groupBy("user_id", col("end").alias("suggested_id"))
        .agg(
            F.min("hops").alias("hops"),
            bool_or(~col("trait").startswith("t")).alias("same_background"),
            bool_or(~col("trait").startswith("b")).alias("same_taste"),
        )
        .join(
            hubs.edges.toDF("user_id", "suggested_id"),
            ["user_id", "suggested_id"],
            "left_anti",
        )
    )
    order_by = [
        "hops",
        (col("same_background") & col("same_taste")).desc(),
        "suggested_id",
    ]
    return top_k_per_group(candidates, ["user_id"], order_by, k).select(
        "user_id", "place", "suggested_id", "hops", "same_background", "same_taste"
    )


def _build_network_and_traits(graph: Graph, crowd: int) -> tuple[Hubs, DataFrame]:
    """Build the friend network and each user's traits as type-prefixed strings, null if any component is null."""
    edges, traits = materialize_all(
        build_friend_edges(graph),
        graph.users.selectExpr(
            "user_id AS src",
            "concat('b', age, ':', nationality) AS background",
            f"concat('b', age + {AGE_OFFSET_YEARS}, ':', nationality) AS older_background",
            "concat('t', topico_fav, ':', ep_fav, ':', personagem_fav) AS taste",
        ),
    )
    return Hubs.of(edges, crowd), traits


def _get_query_traits(
    traits: DataFrame, user_ids: Sequence[int] | None, combined: bool = False
) -> DataFrame:
    return leaving(traits, user_ids).transform(
        _explode_traits, "user_id", ["background", "older_background"], combined
    )


def _get_candidate_traits(traits: DataFrame, combined: bool = False) -> DataFrame:
    return _explode_traits(traits, "end", ["background"], combined)


def _explode_traits(
    traits: DataFrame, owner: str, backgrounds: list[str], combined: bool
) -> DataFrame:
    """Explode traits into (`owner`, trait) rows. With `combined`, add a composite of taste and each background."""
    composite_exprs = (
        [f"concat('+', taste, {background})" for background in backgrounds]
        if combined
        else []
    )
    traits_sql = ", ".join([*backgrounds, "taste", *composite_exprs])
    return traits.selectExpr(
        f"src AS {owner}", f"explode(array({traits_sql})) AS trait"
    ).dropna()


def _build_two_hop_walks(first_hop_edges: DataFrame, edges: DataFrame) -> DataFrame:
    """Build the two-hop walks user_id -> second -> mid."""
    return first_hop_edges.toDF("user_id", "second").join(
        edges.toDF("second", "mid"), "second"
    )


def _find_trails_by_second_hop(
    first_hop_edges: DataFrame,
    edges: DataFrame,
    query_traits: DataFrame,
    candidate_traits: DataFrame,
    k: int,
) -> DataFrame:
    """Find matching trails user_id -> second -> mid -> third -> end, where the last two hops are optional.

    A prefix excludes suffixes that reuse one of its edges: all that start with one particular edge, plus two more. A
    self-loop excludes one more suffix that follows it. Keeping that many extra suffixes preserves the top `k` for every
    prefix, so the result includes each user's top `k` trails.
    """
    prefixes = (
        _build_two_hop_walks(first_hop_edges, edges)
        .where("user_id != second OR second != mid")
        .join(query_traits, "user_id")
    )
    order_by = ["steps", "end", "third"]
    zero_hop_suffixes = candidate_traits.selectExpr(
        "end AS mid", "trait", "0 AS steps", "end AS third", "end"
    )
    one_hop_suffixes = (
        edges.toDF("mid", "end")
        .join(candidate_traits, "end")
        .selectExpr("*", "1 AS steps", "end AS third")
    )
    one_hop_suffixes = top_k_per_group(
        one_hop_suffixes, ["mid", "trait"], order_by, k + 3
    ).drop("place")
    two_hop_suffixes = (
        edges.toDF("mid", "third")
        .join(
            one_hop_suffixes.selectExpr("mid AS third", "trait", "2 AS steps", "end"),
            "third",
        )
        .where("mid != third OR third != end")
    )
    suffixes = top_k_per_group(
        union_all([zero_hop_suffixes, one_hop_suffixes, two_hop_suffixes]),
        ["mid", "trait"],
        order_by,
        2 * (k + 3),
    )

    def is_prefix_edge(src: str, dst: str) -> Column:
        return expr(
            f"({src} = user_id AND {dst} = second) OR ({src} = second AND {dst} = mid)"
        )

    reuses_edge = ((col("steps") > 0) & is_prefix_edge("mid", "third")) | (
        (col("steps") > 1) & is_prefix_edge("third", "end")
    )
    return (
        lookup(prefixes, suffixes.drop("place"), ["mid", "trait"])
        .where(~reuses_edge)
        .withColumn("path", expr("slice(array(second, mid, third, end), 1, steps + 2)"))
        .selectExpr("user_id", "steps + 2 AS hops", "end", "path")
    )


def _find_trails_by_first_hub(
    hubs: Hubs, query_traits: DataFrame, candidate_traits: DataFrame, k: int
) -> DataFrame:
    """Find matching trails from non-hub users through a hub, including each user's top `k`.

    A prefix excludes the suffixes that return to the hub by the same edge, plus at most one more.
    """
    order_by = ["steps", "end", "tail"]
    suffixes = hubs.departures(alike=k + 1).join(candidate_traits, "end")
    hub_predecessors = expr(
        "filter(tail, (node, i) -> node != hub AND get(tail, i + 1) = hub)"
    )
    suffixes = top_k_per_group(
        suffixes.withColumn("back_by", hub_predecessors),
        ["hub", "trait", "back_by"],
        order_by,
        k + 1,
    )
    suffixes = top_k_per_group(
        suffixes.drop("place"), ["hub", "trait"], order_by, 2 * (k + 1)
    )
    prefixes = (
        hubs.approaches(MAX_HOPS - 1)
        .withColumnRenamed("src", "user_id")
        .join(query_traits, "user_id")
    )

    def build_edges_sql(path_column: str) -> str:
        return f"transform(slice({path_column}, 2, {MAX_HOPS}), (node, i) -> array({path_column}[i], node))"

    return (
        lookup(prefixes, suffixes, ["hub", "trait"])
        .where(
            f"hops + steps <= {MAX_HOPS} AND NOT arrays_overlap({build_edges_sql('path')}, {build_edges_sql('tail')})"
        )
        .withColumn("path", expr("slice(path, 2, hops) || slice(tail, 2, steps)"))
        .selectExpr("user_id", "hops + steps AS hops", "end", "path")
    )


def _find_nearest_via_hubs(
    hubs: Hubs, traits: DataFrame, user_ids: Sequence[int] | None, k: int
) -> DataFrame:
    """Find the nearest matches reached through a hub, as (user_id, trait, end, hops).

    Fetches enough matches to leave `k` after the user and their friends are filtered out.
    """
    hub_distances = hubs.nodes.selectExpr("src AS hub", "src AS end", "0 AS steps")
    for _ in range(MAX_HOPS):
        next_distances = (
            hub_distances.toDF("hub", "src", "steps")
            .join(hubs.edges, "src")
            .selectExpr("hub", "dst", "steps + 1")
        )
        hub_distances = materialize(
            hub_distances.union(next_distances)
            .groupBy("hub", "end")
            .agg(F.min("steps").alias("steps"))
        )
    ranked_candidates = add_row_numbers(
        hub_distances.join(_get_candidate_traits(traits, combined=True), "end"),
        ["steps", "end"],
        "nth",
        ["hub", "trait"],
    )
    return (
        lookup(hubs.arrivals(MAX_HOPS - 1), hubs.edges.groupBy("src").count(), "src")
        .withColumnRenamed("src", "user_id")
        .join(_get_query_traits(traits, user_ids, combined=True), "user_id")
        .withColumn("nth", explode(sequence(lit(1), col("count") + k + 1)))
        .join(ranked_candidates, ["hub", "trait", "nth"])
        .selectExpr("user_id", "trait", "end", "hops + steps AS hops")
        .where(col("hops") <= MAX_HOPS)
    )
