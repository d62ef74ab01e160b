"""Adjacency lists and integer node encoding for iterative graph search, so each step shuffles only its frontier."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import IntegralType

from reelyard.operators.edges import Bundles, Edges
from reelyard.operators.joins import (
    HOT_KEY_THRESHOLD,
    broadcast_if_small,
    repartition_for_fanout,
    union_all,
)
from reelyard.operators.lineage import materialize, materialize_with_metrics, stored
from reelyard.operators.ranking import SLICE_COLUMN, Ordered

ENDPOINT_COLUMNS = ("dst", "src")


def has_non_integer_nodes(edges: Edges) -> bool:
    """Return whether the node ids have a non-integer type."""
    return not isinstance(edges.direct.schema["src"].dataType, IntegralType)


@dataclass(frozen=True)
class NodeNumbers:
    """A lookup `table` (name, number) of integer node ids, assigned in name order to preserve path ordering."""

    table: DataFrame

    @classmethod
    def of(cls, edges: Edges, extra_df: DataFrame) -> "NodeNumbers":
        """Assign integer ids to the nodes in `edges` and in the `src` or `dst` columns of `extra_df`."""
        dfs = [
            edges.direct,
            extra_df,
            *(df for b in edges.bundles for df in (b.entering, b.leaving)),
        ]
        names = union_all(
            df.select(explode(array(*_get_endpoint_columns(df))).alias("name"))
            for df in dfs
        )
        ordered = Ordered.of(names.distinct(), [], ["name"])
        node_id = col("number").cast("int" if ordered.row_count < 2**31 else "bigint")
        return cls(
            stored(
                ordered.running(number=lit(1))
                .drop(SLICE_COLUMN)
                .withColumn("number", node_id)
            )
        )

    def in_rows(self, df: DataFrame) -> DataFrame:
        """Encode the node names in `src` and `dst` as integer ids."""
        columns = df.columns
        for endpoint in _get_endpoint_columns(df):
            df = (
                df.join(self.table.toDF(endpoint, "_number"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("_number", endpoint)
            )
        return stored(df.select(*columns))

    def in_edges(self, edges: Edges) -> Edges:
        bundles = (
            Bundles(self.in_rows(b.entering), self.in_rows(b.leaving))
            for b in edges.bundles
        )
        return Edges(self.in_rows(edges.direct), tuple(bundles))

    def named_paths(self, df: DataFrame) -> DataFrame:
        """Decode the integer ids in `path` to node names. The other columns must uniquely identify each row."""
        keys = df.drop("path").columns
        return (
            df.select(*keys, posexplode("path").alias("nth", "number"))
            .join(self.table, "number")
            .repartition(*keys)
            .groupBy(*keys)
            .agg(sort_array(collect_list(struct("nth", "name")))["name"].alias("path"))
        )


@dataclass(frozen=True)
class Adjacency:
    """Edges grouped by source node.

    Non-hub nodes have adjacency `lists` (node, neighbours), kept partitioned by node so joins don't reshuffle them.
    `fan_out` is their edge-weighted mean out-degree. The `hubs` (node) have too many edges for a list, so their edges
    are held in `crowded`, along with any bundles.
    """

    lists: DataFrame
    fan_out: int
    hubs: DataFrame
    hub_edges: int
    crowded: Edges

    @classmethod
    @contextmanager
    def of(
        cls, edges: Edges, hub_threshold: int = HOT_KEY_THRESHOLD
    ) -> Iterator["Adjacency"]:
        """Build the adjacency lists and cache them until the context exits."""
        degrees, metrics = materialize_with_metrics(
            edges.direct.groupBy("src").count(),
            hubs=expr(f"count_if(count > {hub_threshold})"),
            hub_edges=expr(f"coalesce(sum(if(count > {hub_threshold}, count, 0)), 0)"),
            listed=expr(f"coalesce(sum(if(count > {hub_threshold}, 0, count)), 0)"),
            squares=expr(
                f"coalesce(sum(if(count > {hub_threshold}, 0, count * count)), 0)"
            ),
        )
        hubs = broadcast_if_small(
            materialize(degrees.where(col("count") > hub_threshold).select("src")),
            metrics["hubs"],
        )
        hub_edges_df = (
            stored(edges.direct.join(hubs, "src", "left_semi"))
            if metrics["hubs"]
            else edges.direct.limit(0)
        )
        non_hub_edges_df = edges.direct.join(
            hubs, "src", "left_anti"
        ).withColumnRenamed("src", "node")
        adjacency_lists = (
            repartition_for_fanout(
                non_hub_edges_df, "node", expected_rows=metrics["listed"]
            )
            .groupBy("node")
            .agg(sort_array(collect_set("dst")).alias("neighbours"))
            .sortWithinPartitions("node")
            .persist()
        )
        try:
            adjacency_lists.count()
            fan_out = metrics["squares"] // max(metrics["listed"], 1)
            yield cls(
                adjacency_lists,
                fan_out,
                hubs.toDF("node"),
                metrics["hub_edges"],
                Edges(hub_edges_df, edges.bundles),
            )
        finally:
            adjacency_lists.unpersist()

    def carry(self, values: DataFrame) -> DataFrame:
        """Propagate values like `Edges.carry`, assuming the caller keeps the minimum value per node."""
        keys = values.columns[2:]
        joined = self.lists.join(values.toDF("node", "value", *keys), "node")
        messages = joined.selectExpr("explode(neighbours) AS node", "value", *keys)
        return messages.unionByName(self.crowded.carry(values, F.min))


def _get_endpoint_columns(df: DataFrame) -> list[str]:
    return [endpoint for endpoint in ENDPOINT_COLUMNS if endpoint in df.columns]
