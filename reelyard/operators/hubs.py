"""Skew handling for trails through hubs (nodes with a very high out-degree).

Expanding a hub's edges for every incoming trail would produce the cross product of its predecessors and successors.
Instead, each trail is split at its first hub. The prefix uses only non-hub edges, which have bounded fan-out, and the
suffixes are computed once per hub and reused for every source that reaches it.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
)

from reelyard.operators.joins import broadcast_if_small, lookup, union_all
from reelyard.operators.lineage import materialize_with_count, materialize
from reelyard.operators.ranking import top_k_per_group
from reelyard.operators.trails import (
    MAX_COUNTED_HOPS,
    count_trails,
    extend_trails,
    list_trails,
)


@dataclass(frozen=True)
class Hubs:
    """A graph's hub `nodes` (src) and their `count`, all its `edges`, and the `ordinary` edges from non-hub sources."""

    nodes: DataFrame
    count: int
    edges: DataFrame
    ordinary: DataFrame

    @classmethod
    def of(cls, edges: DataFrame, hub_threshold: int) -> "Hubs":
        hubs, hub_count = materialize_with_count(
            edges.groupBy("src")
            .count()
            .where(col("count") > hub_threshold)
            .select("src")
        )
        non_hub_edges = (
            materialize(
                edges.join(broadcast_if_small(hubs, hub_count), "src", "left_anti")
            )
            if hub_count
            else edges
        )
        return cls(hubs, hub_count, edges, non_hub_edges)

    def approaches(self, max_hops: int) -> DataFrame:
        """Return the trails (src, hops, hub, path) of 1 to `max_hops` non-hub edges that end at a hub."""
        reversed_trails = list_trails(
            self.ordinary.selectExpr("dst AS src", "src AS dst"),
            1,
            max_hops,
            self.nodes,
        )
        return reversed_trails.selectExpr(
            "dst AS src", "hops", "src AS hub", "reverse(path) AS path"
        )

    def arrivals(self, max_hops: int) -> DataFrame:
        """Count the trails (`ways`) from `src` to its first `hub`, by `hops`. Each hub reaches itself in zero hops."""
        zero_hop_counts = self.nodes.selectExpr(
            "src", "src AS hub", "0 AS hops", "1L AS ways"
        )
        if not max_hops:
            return zero_hop_counts
        return zero_hop_counts.union(
            self.approaches(max_hops).groupBy("src", "hub", "hops").count()
        )

    def departures(self, alike: int) -> DataFrame:
        """Return trails (hub, steps, end, tail) of up to three edges. Pruning keeps the first `alike` per last edge."""
        short_trails = materialize(list_trails(self.edges, 1, 2, self.nodes))
        pruned_trails = top_k_per_group(
            short_trails.where("hops = 2"), ["src", "dst"], ["path"], alike + 1
        ).drop("place")
        return short_trails.unionByName(
            extend_trails(pruned_trails, self.edges, 3)
        ).toDF("hub", "steps", "end", "tail")

    def surroundings(self, max_radius: int, group_col: str) -> DataFrame:
        """Count each `hub`'s `trails` within each `radius` up to `max_radius`, grouped by their end's `group_col`."""
        counts = count_trails(
            self.edges, range(1, max_radius + 1), group_col, self.nodes
        ).dropna()
        return (
            counts.withColumn("radius", explode(sequence("hops", lit(max_radius))))
            .groupBy(col("src").alias("hub"), "radius", group_col)
            .agg(F.sum("trails").alias("trails"))
        )

    def with_front_runners(
        self,
        non_hub_counts: DataFrame,
        prefix_counts: DataFrame,
        radius: int,
        group_col: str,
        leaders: int = 1,
    ) -> DataFrame:
        """Add trails through hubs to `non_hub_counts` (src, `group_col`, trails), for top-ranking candidates only.

        Sources with identical prefix counts share the same hub trail counts. The value with the most trails is
        therefore either also reachable by non-hub edges, or among the top `leaders` values of those shared counts.
        `radius` must be at most three.
        """
        prefix_weights = [
            prefix_counts.selectExpr("src", "hub", f"{radius} - hops AS radius", "ways")
        ]
        suffix_counts = [self.surroundings(radius, group_col)]
        if radius == MAX_COUNTED_HOPS:
            # Only src > hub > src > hub repeats an edge across the split. It ends at the hub, so subtract at radius 0.
            edges_to_hubs = self.ordinary.join(self.nodes.toDF("dst"), "dst")
            reciprocal_edges = edges_to_hubs.join(
                self.edges.selectExpr("dst AS src", "src AS dst"),
                ["src", "dst"],
                "left_semi",
            )
            prefix_weights.append(
                reciprocal_edges.selectExpr(
                    "src", "dst AS hub", "0 AS radius", "-1L AS ways"
                )
            )
            suffix_counts.append(
                edges_to_hubs.selectExpr(
                    "dst AS hub", "0 AS radius", group_col, "1L AS trails"
                )
                .dropna()
                .distinct()
            )
        signature = sort_array(collect_list(struct("hub", "radius", "ways")))
        signatures = materialize(
            union_all(prefix_weights).groupBy("src").agg(signature.alias("kind"))
        )
        shared_counts = materialize(
            signatures.select("kind")
            .distinct()
            .select("kind", inline("kind"))
            .join(union_all(suffix_counts), ["hub", "radius"])
            .groupBy("kind", group_col)
            .agg(F.sum(col("ways") * col("trails")).alias("shared"))
            .where("shared > 0")
        )
        joined_counts = non_hub_counts.join(signatures, "src", "left").join(
            shared_counts, ["kind", group_col], "left"
        )
        top_shared = lookup(
            signatures,
            top_k_per_group(
                shared_counts, ["kind"], [desc("shared"), group_col], leaders
            ),
            "kind",
        )
        return joined_counts.selectExpr(
            "src", group_col, "trails + coalesce(shared, 0) AS trails"
        ).union(top_shared.select("src", group_col, "shared"))
