"""Write a stream to a warehouse, committing each micro-batch exactly once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reelyard.operators.lineage import materialize
from reelyard.sources.warehouse import TableChanges, Table, Warehouse

BatchChangesFn = Callable[[DataFrame], Mapping[str, TableChanges]]


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    compute_changes: BatchChangesFn,
    output_mode: str = "append",
    every: str | None = None,
) -> None:
    """Commit each micro-batch, passing `compute_changes(batch)` as keyword arguments to `Warehouse.commit`.

    Returns once all available data is processed, or keeps running if `every` sets a trigger interval such as
    "1 minute". A later call resumes from the checkpoint stored in the warehouse. The batch ID is committed with
    the changes, so a batch that Spark replays after a restart is detected and not applied twice.
    """
    batch_marker = f"last batch of {name}"
    empty_df = warehouse.spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in stream.schema)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # The union moves the batch from the stream's session, which disables adaptive query execution, to the job's,
        # where it is partitioned by size rather than by the number of state stores. Replayed batches are
        # materialized too, because evaluating them is what updates the streaming state.
        rebalanced_batch = materialize(empty_df.unionByName(batch).hint("rebalance"))
        if batch_id > warehouse.marks.get(batch_marker, -1):
            warehouse.commit(
                **compute_changes(rebalanced_batch), marks={batch_marker: batch_id}
            )

    query = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.path}/_streams/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if batch_marker not in warehouse.marks:
        warehouse.commit(**compute_changes(empty_df), marks={batch_marker: -1})


def add_to_stored_totals(
    warehouse: Warehouse, table: Table, increments: DataFrame
) -> DataFrame:
    """Return updated totals for the keys in `increments` by adding each non-key column to its stored value."""
    if table not in warehouse:
        return increments
    increments = materialize(increments)
    value_fields = [field for field in increments.schema if field.name not in table.key]
    return (
        increments.unionByName(warehouse.read(table, keys_of=increments))
        .groupBy(*table.key)
        .agg(
            *(
                F.sum(field.name).cast(field.dataType).alias(field.name)
                for field in value_fields
            )
        )
    )
