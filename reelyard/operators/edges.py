"""Directed edges with complete bipartite subgraphs (bundles) stored as two node lists instead of their cross product."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, sort_array

from reelyard.operators.joins import HOT_KEY_THRESHOLD, find_hot_keys, lookup, union_all
from reelyard.operators.lineage import (
    materialize_with_count,
    materialize,
    materialize_all,
)
from reelyard.operators.ranking import running_maximum

# Node ids have at most 18 digits, so adding this offset gives a bundle id that can't collide with a node id.
BUNDLE_OFFSET = 2 * 10**18


@dataclass(frozen=True)
class Bundles:
    """Compressed edges: each node `entering` a bundle (src, bundle) links to every node `leaving` it (bundle, dst)."""

    entering: DataFrame
    leaving: DataFrame

    def reversed(self) -> "Bundles":
        return Bundles(
            entering=self.leaving.selectExpr("dst AS src", "bundle"),
            leaving=self.entering.selectExpr("bundle", "src AS dst"),
        )

    def loops(self) -> DataFrame:
        """Return the nodes (src) that have a self-loop through a bundle."""
        return self.entering.join(
            self.reversed().entering, ["src", "bundle"], "left_semi"
        ).select("src")

    def carry(self, values: DataFrame, agg_fn: Callable[[str], Column]) -> DataFrame:
        """Aggregate `values` (src, value, optional keys) per bundle and propagate the result to its destinations."""
        keys = values.columns[2:]
        aggregated = (
            self.entering.join(values, "src")
            .groupBy("bundle", *keys)
            .agg(agg_fn("value").alias("value"))
        )
        return lookup(self.leaving, aggregated, "bundle")

    def carry_upward(self, values: DataFrame) -> DataFrame:
        """Propagate to each destination the maximum value among its bundle's sources with a smaller node id."""
        senders = self.entering.join(values, "src").selectExpr(
            "bundle", "src AS node", "true AS sends", "value"
        )
        receivers = self.leaving.selectExpr(
            "bundle", "dst AS node", "false AS sends", "null AS value"
        )
        running_max = running_maximum(
            senders.unionByName(receivers),
            ["bundle"],
            ["node", "sends"],
            best=col("value"),
        )
        return running_max.where("NOT sends AND best IS NOT NULL").selectExpr(
            "node AS dst", "best AS value"
        )


@dataclass(frozen=True)
class Edges:
    """A set of `direct` edges (src, dst) plus compressed edges in `bundles`. All DataFrames should be materialized."""

    direct: DataFrame
    bundles: tuple[Bundles, ...] = ()

    @classmethod
    def through(
        cls, sources: DataFrame, targets: DataFrame, crowd: int = HOT_KEY_THRESHOLD
    ) -> "Edges":
        """Build deduplicated edges by joining `sources` (src, via) to `targets` (via, dst) on `via`.

        Pairs become direct edges unless `via` is a hot key, with more than `crowd` rows on both sides. Sources with
        the same set of hot keys share one bundle. Both inputs must be distinct.
        """
        sources, targets = materialize_all(sources, targets)
        hot_keys, hot_key_count = materialize_with_count(
            find_hot_keys(sources, targets, "via", crowd)
        )
        if not hot_key_count:
            return cls(
                materialize(
                    sources.join(targets, "via").select("src", "dst").distinct()
                )
            )

        key_set = sort_array(collect_list("via")).alias("vias")
        source_key_sets = materialize(
            sources.join(hot_keys, "via").groupBy("src").agg(key_set)
        )
        bundle_ids = source_key_sets.groupBy("vias").agg(
            (F.min("src") + BUNDLE_OFFSET).alias("bundle")
        )
        entering, leaving = materialize_all(
            lookup(source_key_sets, bundle_ids, "vias").select("src", "bundle"),
            bundle_ids.withColumn("via", explode("vias"))
            .join(targets, "via")
            .select("bundle", "dst")
            .distinct(),
        )
        unbundled = (
            sources.join(hot_keys, "via", "left_anti")
            .join(entering, "src", "left")
            .join(targets, "via")
            .join(leaving, ["bundle", "dst"], "left_anti")
        )
        return cls(
            materialize(unbundled.select("src", "dst").distinct()),
            (Bundles(entering, leaving),),
        )

    def reversed(self) -> "Edges":
        return Edges(
            self.direct.selectExpr("dst AS src", "src AS dst"),
            tuple(b.reversed() for b in self.bundles),
        )

    def both_ways(self) -> "Edges":
        direct = self.direct.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
        return Edges(direct, self.bundles + self.reversed().bundles)

    def renamed(self, id_fn: Callable[[str], Column]) -> "Edges":
        """Remap node ids using `id_fn`, which takes an endpoint column name and returns the new id expression."""

        def remap_ids(df: DataFrame) -> DataFrame:
            return df.withColumns(
                {
                    endpoint: id_fn(endpoint)
                    for endpoint in ("src", "dst")
                    if endpoint in df.columns
                }
            )

        return Edges(
            remap_ids(self.direct),
            tuple(
                Bundles(remap_ids(b.entering), remap_ids(b.leaving))
                for b in self.bundles
            ),
        )

    def plus(self, extra_edges: DataFrame) -> "Edges":
        """Return a copy with `extra_edges` appended to the direct edges, without deduplicating."""
        return replace(self, direct=materialize(self.direct.unionByName(extra_edges)))

    def written_out(self) -> DataFrame:
        """Return the full edge list (src, dst) with all bundles expanded."""
        expanded = (
            b.entering.join(b.leaving, "bundle").drop("bundle") for b in self.bundles
        )
        return union_all([self.direct, *expanded])

    def with_bundles_as_nodes(self) -> DataFrame:
        """Return an edge list (src, dst) with the same reachability, treating each bundle as an intermediate node."""
        bundle_edges = (
            df.toDF("src", "dst")
            for b in self.bundles
            for df in (b.entering, b.leaving)
        )
        return union_all([self.direct, *bundle_edges])

    def carry(self, values: DataFrame, agg_fn: Callable[[str], Column]) -> DataFrame:
        """Propagate `values` (node, value) along the edges, returning messages (node, value).

        The caller must aggregate the messages per node with `agg_fn`. Extra columns pass through as grouping keys.
        """
        keys = values.columns[2:]
        values = values.toDF("src", "value", *keys)
        messages = [
            self.direct.join(values, "src"),
            *(b.carry(values, agg_fn) for b in self.bundles),
        ]
        return union_all(
            df.selectExpr("dst AS node", "value", *keys) for df in messages
        )

    def carry_upward(self, values: DataFrame) -> DataFrame:
        """Propagate values like `carry` with `F.max`, but only along edges where `src < dst`."""
        values = values.toDF("src", "value")
        messages = [
            self.direct.where("src < dst").join(values, "src"),
            *(b.carry_upward(values) for b in self.bundles),
        ]
        return union_all(df.selectExpr("dst AS node", "value") for df in messages)


def is_bundle(column: str) -> Column:
    """Check whether a node id from `Edges.with_bundles_as_nodes` is a bundle id."""
    return col(column) > BUNDLE_OFFSET // 2
