"""Top-k membership in a ranking that changes over time, computed for all time steps at once.

`initial_scores` has columns (member, score). `changes` has columns (moment, member, delta), with one row per moment and
member, where `moment` is a time step starting at 1. Members are ranked by score descending, then by member ascending.
A member without an initial score enters the ranking with its first change.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, greatest, lit, sequence, when

from reelyard.operators.concurrency import run_concurrently
from reelyard.operators.lineage import materialize, materialize_with_metrics
from reelyard.operators.ranking import running_totals


@dataclass(frozen=True)
class Standings:
    """Members classified by their score bounds: some are `always` in the top k, and most can be pruned.

    Only the `contested` members, which compete for the remaining `places`, need to be tracked over time. `contested`
    is None if there are no such members.
    """

    always: DataFrame
    contested: DataFrame | None
    places: int
    last_moment: int

    @classmethod
    def of(cls, initial_scores: DataFrame, bounds: DataFrame, k: int) -> "Standings":
        """Classify members, given that all changes fall within `bounds` (moment, member, least, greatest)."""
        deltas = bounds.selectExpr(
            "moment", "member", "least(least, 0) AS down", "greatest(greatest, 0) AS up"
        )
        ranges, metrics = materialize_with_metrics(
            deltas.union(initial_scores.selectExpr("0L", "member", "score", "score"))
            .groupBy("member")
            .agg(
                (F.min("moment") == 0).alias("opens"),
                F.max("moment").alias("last_moment"),
                F.sum("down").alias("lowest"),
                F.sum("up").alias("highest"),
            ),
            last_moment=F.max("last_moment"),
        )
        kth_by_lowest, top_by_highest = run_concurrently(
            ranges.sparkSession,
            ranges.where("opens").orderBy(desc("lowest"), "member").offset(k - 1).first,
            lambda: ranges.orderBy(desc("highest"), "member").take(k + 1),
        )
        # If a member's worst case outranks the (k + 1)th best case, fewer than k others can ever rank above it.
        cutoff_keys = [(-row.highest, row.member) for row in top_by_highest[k:]]
        guaranteed = [
            row
            for row in top_by_highest[:k]
            if row.opens and all(_worst_case_sort_key(row) < key for key in cutoff_keys)
        ]
        always_top_k = (
            col("opens")
            & _ranks_at_or_above("lowest", max(guaranteed, key=_worst_case_sort_key))
            if guaranteed
            else lit(False)
        )
        can_reach_top_k = (
            _ranks_at_or_above("highest", kth_by_lowest) if kth_by_lowest else lit(True)
        )
        contested = (
            ranges.where(can_reach_top_k & ~always_top_k).select("member")
            if len(guaranteed) < min(k, len(top_by_highest))
            else None
        )
        return cls(
            ranges.where(always_top_k).select("member"),
            contested,
            k - len(guaranteed),
            metrics["last_moment"] or 0,
        )

    def contested_leaders(
        self, initial_scores: DataFrame, changes: DataFrame, after: int = 0
    ) -> DataFrame:
        """Return (moment, member) for changes later than `after` whose contested member was in the top k just before."""
        deltas = (
            initial_scores.selectExpr("0L AS moment", "member", "score AS delta")
            .unionByName(changes)
            .join(self.contested, "member", "left_semi")
        )
        if after:
            relative_moment = greatest(col("moment") - after, lit(0)).alias("moment")
            deltas = deltas.groupBy(relative_moment, "member").agg(
                F.sum("delta").alias("delta")
            )
        history = running_totals(
            deltas, ["member"], ["moment"], after=col("delta"), nth=lit(1)
        )
        # Each change retracts the member's old score (sign -1) and inserts the new one (sign 1).
        events_sql = "explode(if(nth = 1, map(1, after), map(1, after, -1, after - delta))) AS (sign, score)"
        score_events = history.selectExpr("moment", "member", events_sql)
        ahead_counts = _count_members_ahead(
            score_events, max(self.last_moment - after, 1).bit_length()
        )
        return ahead_counts.where(col("ahead") < self.places).select(
            (col("moment") + after).alias("moment"), "member"
        )


def find_top_k_before_change(
    initial_scores: DataFrame, changes: DataFrame, k: int
) -> DataFrame:
    """Return (moment, member) for each change whose member was in the top `k` just before that moment."""
    changes = materialize(changes)
    standings = Standings.of(
        initial_scores,
        changes.selectExpr("*", "delta AS least", "delta AS greatest"),
        k,
    )
    leaders = changes.join(standings.always, "member", "left_semi").select(
        "moment", "member"
    )
    return (
        leaders
        if standings.contested is None
        else leaders.union(standings.contested_leaders(initial_scores, changes))
    )


def _worst_case_sort_key(row: Row) -> tuple:
    return -row.lowest, row.member


def _ranks_at_or_above(bound_col: str, other: Row) -> Column:
    """Check whether a member scored at `bound_col` ranks at or above `other` at its lowest score."""
    return (col(bound_col) > other.lowest) | (
        (col(bound_col) == other.lowest) & (col("member") <= other.member)
    )


def _count_members_ahead(score_events: DataFrame, moment_bits: int) -> DataFrame:
    """For each score retraction, count the members ranked ahead as the net number of earlier, better-ranked inserts.

    Uses divide and conquer over time: any two moments fall in opposite halves of exactly one span. Within each span,
    events in the first half are summed in score order, and events in the second half read that sum. This needs one
    running total over a few rows per event, whereas comparing events pairwise would be quadratic.
    """
    events_by_span = (
        score_events.withColumn("bit", explode(sequence(lit(0), lit(moment_bits - 1))))
        .selectExpr(
            "*",
            "shiftright(moment, bit + 1) AS span",
            "getbit(moment, bit) = 1 AS reads",
        )
        .where("NOT reads OR sign < 0")
    )
    totals = running_totals(
        events_by_span,
        ["bit", "span"],
        [desc("score"), "member", desc("moment"), "sign"],
        ahead=when(col("reads"), 0).otherwise(col("sign")),
    )
    return (
        totals.where("reads")
        .groupBy("moment", "member")
        .agg(F.sum("ahead").alias("ahead"))
    )
