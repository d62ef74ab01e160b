"""Pack documents into fixed-capacity sequences using the minimum bin slack heuristic.

Chunks of equal length are interchangeable, so bins are planned from a histogram of chunk lengths. The histogram has at
most `capacity` entries regardless of corpus size, so a single plan covers all chunks. Spark then numbers the chunks of
each length and assigns them to the matching slots in the plan.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from reelyard.llm.encoding import Encoder
from reelyard.llm.tasks import (
    Columns,
    lengths_to_offsets,
    map_batches,
    create_broadcast_table,
)
from reelyard.llm.token_shards import checksums
from reelyard.operators.lineage import stored
from reelyard.operators.ranking import add_row_numbers

# (pattern, bin count) pairs, where a pattern maps each chunk length to the number of such chunks per bin.
PackingPlan = list[tuple[Counter[int], int]]


def pack(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Tokenise documents (`doc_id`, `text`) and pack them into as few sequences of `capacity` tokens as possible.

    Only documents longer than `capacity` are split, into full chunks plus a remainder. Returns each chunk's `doc_id`,
    index `piece`, `start` in the document, `length`, `ids_crc32`, `sequence_id`, `offset` in the sequence and `ids`.

    Null or empty text encodes to just the end token. Every row is packed, including duplicates and rows with null ids.
    Chunks of equal length are assigned in id order. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    texts_df = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT, ids ARRAY<INT>"
    chunks_df = map_batches(
        texts_df,
        partial(_tokenize_and_chunk, encoder=encoder, capacity=capacity),
        schema,
    )
    chunks_df = stored(chunks_df.withColumn("key", monotonically_increasing_id()))

    plan = plan_bins(dict(chunks_df.groupBy("length").count().collect()), capacity)
    slots_df = create_broadcast_table(
        docs.sparkSession,
        _flatten_plan(plan),
        "length BIGINT, first_turn BIGINT, turns BIGINT, first_bin BIGINT, bins BIGINT, first_offset BIGINT",
    )
    assignments_df = (
        add_row_numbers(
            chunks_df.drop("ids", "start"),
            ["doc_id", "piece", "ids_crc32", "key"],
            "turn",
            keys=["length"],
        )
        .join(slots_df, "length")
        .withColumn("turn", col("turn") - col("first_turn"))
        .where("turn >= 0 AND turn < turns")
        .selectExpr(
            "key",
            "first_bin + turn % bins AS sequence_id",
            "first_offset + turn div bins * length AS offset",
        )
    )
    return chunks_df.join(assignments_df, "key").select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(chunks_df: DataFrame) -> DataFrame:
    """Assemble packed chunks into one row per sequence, with its token `ids`, `doc_ids` and their start `offsets`."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        chunks_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def plan_bins(length_counts: Mapping[int, int], capacity: int) -> PackingPlan:
    """Build a packing plan from a length histogram, filling each bin as tightly as the remaining chunks allow.

    Starting each bin with the longest chunk saves short chunks for filling gaps, and usually reaches the lower bound on
    the bin count. If it does not, a second plan is built without that constraint and the one with fewer bins is used.
    """
    plan = list(_fill_bins(length_counts, capacity, longest_first=True))
    if (
        bin_count(plan) * capacity
        < sum(length * count for length, count in length_counts.items()) + capacity
    ):
        return plan
    return min(
        plan,
        list(_fill_bins(length_counts, capacity, longest_first=False)),
        key=bin_count,
    )


def bin_count(plan: PackingPlan) -> int:
    return sum(num_bins for _, num_bins in plan)


def solve_subset_sum(
    lengths: list[int], length_counts: Mapping[int, int], capacity: int
) -> list[int]:
    """Select the chunk lengths with the largest sum not exceeding `capacity`, preferring longer chunks.

    `lengths` must be sorted ascending. Bit `n` of `reachable` is set if a subset of the chunks seen so far sums to `n`.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        for _ in range(min(length_counts[length], capacity // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    total, selected = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(history):
        if not (prev_reachable >> total) & 1:
            selected.append(length)
            total -= length
    return selected


def _fill_bins(
    length_counts: Mapping[int, int], capacity: int, longest_first: bool
) -> Iterator[tuple[Counter[int], int]]:
    remaining = Counter(length_counts)
    lengths = sorted(length_counts)
    while lengths:
        initial_lengths = lengths[-1:] if longest_first else []
        remaining.subtract(initial_lengths)
        pattern = Counter(
            initial_lengths
            + solve_subset_sum(lengths, remaining, capacity - sum(initial_lengths))
        )
        remaining.update(initial_lengths)
        # Removing chunks cannot enable a tighter fit, so this pattern stays optimal for as long as it can be repeated.
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * num_bins
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, num_bins


def _flatten_plan(plan: PackingPlan) -> Iterator[tuple[int, ...]]:
    """Yield a row per pattern and length. Each pattern nearly exhausts a length, so capacity bounds the pattern count."""
    assigned_counts, first_bin = Counter(), 0
    for pattern, num_bins in plan:
        offset = 0
        for length, count in pattern.items():
            yield length, assigned_counts[
                length
            ] + 1, count * num_bins, first_bin, num_bins, offset
            assigned_counts[length] += count * num_bins
            offset += count * length
        first_bin += num_bins


def _tokenize_and_chunk(
    batch: pa.RecordBatch, encoder: Encoder, capacity: int
) -> Columns:
    token_ids, doc_offsets = encoder.encode(batch["text"])
    chunk_counts = -(-np.diff(doc_offsets) // capacity)
    doc_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    chunk_idx = np.arange(len(doc_idx)) - lengths_to_offsets(chunk_counts)[doc_idx]
    chunk_offsets = np.append(
        doc_offsets[doc_idx] + chunk_idx * capacity, len(token_ids)
    )
    chunks = pa.ListArray.from_arrays(chunk_offsets, token_ids.view(np.int32))
    return (
        batch["doc_id"].take(doc_idx),
        chunk_idx,
        chunk_idx * capacity,
        np.diff(chunk_offsets),
        checksums(token_ids, chunk_offsets),
        chunks,
    )
