"""First-come, first-served allocation of limited stock to all-or-nothing requests.

Whether a request can be served depends on which earlier requests were, which makes the problem hard to parallelize.
The algorithm alternates two passes over the undecided requests, and both make only final decisions:

* Bounds pass (fully parallel): serve a request if it fits even when all earlier undecided requests are served, and
  reject it if it doesn't fit even when none are. This resolves most requests.
* Replay pass: process a bounded number of the earliest requests sequentially. This resolves long dependency chains,
  where the bounds pass alone would decide only one request per iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, when

from reelyard.operators.joins import lookup, union_all
from reelyard.operators.lineage import materialize_with_count, materialize
from reelyard.operators.ranking import Ordered, add_row_numbers

# Maximum claims replayed by one task per pass. May be exceeded to keep the last request's claims together.
MAX_REPLAY_CLAIMS = 250_000


def find_contested_claims(claims: DataFrame, stock: DataFrame) -> DataFrame:
    """Return the claims (request, item, units) on items whose total demand exceeds their `stock` (item, stock).

    The result has one row per request and item, with the item's stock. Items without a stock row are unlimited.
    """
    oversubscribed = (
        claims.groupBy("item")
        .agg(F.sum("units").alias("asked"))
        .join(stock, "item")
        .where(col("asked") > col("stock"))
        .select("item", col("stock").cast("bigint"))
    )
    return (
        lookup(claims, oversubscribed, "item")
        .groupBy("request", "item", "stock")
        .agg(F.sum("units").alias("units"))
    )


def refused_requests(
    queue: Ordered, replay_claims: int = MAX_REPLAY_CLAIMS
) -> DataFrame:
    """Return the requests that sequential allocation in ascending request order would reject.

    `queue` must hold contested claims with positive units, ordered by request within item.
    """
    undecided = queue.rows.withColumnRenamed("stock", "room")
    decisions = []
    for step in count(1):
        decisions.append(materialize(_decide_by_bounds(queue.with_rows(undecided))))
        undecided, undecided_count = materialize_with_count(
            _drop_decided_claims(queue.with_rows(undecided), decisions[-1]), step
        )
        if undecided_count <= replay_claims:
            if undecided_count:
                decisions.append(materialize(_decide_by_replay(undecided)))
            return union_all(decisions).where(~col("served")).select("request")
        decisions.append(
            materialize(
                _decide_by_replay(_get_earliest_claims(undecided, replay_claims))
            )
        )
        undecided = materialize(
            _drop_decided_claims(queue.with_rows(undecided), decisions[-1])
        )


def _decide_by_bounds(queue: Ordered) -> DataFrame:
    """Run the bounds pass. `room` is the stock remaining after the earlier requests known to be served."""
    return (
        queue.running(asked=col("units"))
        .groupBy("request")
        .agg(
            bool_and(col("asked") <= col("room")).alias("served"),
            bool_or(col("units") > col("room")).alias("refused"),
        )
        .where(col("served") | col("refused"))
        .select("request", "served")
    )


def _drop_decided_claims(queue: Ordered, decisions: DataFrame) -> DataFrame:
    return (
        queue.with_rows(queue.rows.join(decisions, "request", "left"))
        .running(taken=when(col("served"), col("units")).otherwise(0))
        .where(col("served").isNull())
        .withColumn("room", col("room") - col("taken"))
        .select(*queue.rows.columns)
    )


def _get_earliest_claims(claims: DataFrame, limit: int) -> DataFrame:
    """Return all claims of the requests that appear in the first `limit` claims."""
    earliest = add_row_numbers(
        claims.select("request", "item"), ["request", "item"], "position"
    ).where(col("position") <= limit)
    return claims.where(col("request") <= earliest.agg(F.max("request")).first()[0])


def _decide_by_replay(claims: DataFrame) -> DataFrame:
    """Process the earliest undecided requests sequentially in one task. The caller must limit the number of claims."""

    def replay_partition(batches):
        from collections import Counter
        from itertools import groupby

        import pyarrow

        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        allocated, served = Counter(), {}
        for request, request_rows in groupby(rows, key=lambda row: row[0]):
            request_claims = [row[1:] for row in request_rows]
            served[request] = all(
                allocated[item] + units <= available
                for item, units, available in request_claims
            )
            if served[request]:
                allocated.update({item: units for item, units, _ in request_claims})
        yield pyarrow.record_batch(
            {"request": list(served), "served": list(served.values())}
        )

    return (
        claims.select("request", "item", "units", "room")
        .repartition(1)
        .sortWithinPartitions("request")
        .mapInArrow(replay_partition, "request BIGINT, served BOOLEAN")
    )
