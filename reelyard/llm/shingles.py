"""Word shingles, ordered by ascending document frequency across the corpus.

One row per shingle would make the shuffles many times larger than the corpus, so texts are hash-partitioned into chunks
of a few megabytes. Each chunk pre-aggregates its shingle counts and sends them as packed arrays to the owning buckets.
Each bucket sums the counts and returns frequency levels in request order. A chunk sends each shingle only once.

A shingle is identified by a 57-bit hash. Its *token* stores the frequency level in the higher bits, so the rarest
tokens sort first.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64
from xxhash import xxh3_64_intdigest

from reelyard.llm.tasks import (
    Columns,
    lengths_to_offsets,
    rows_to_columns,
    map_cogroups,
    map_groups,
)
from reelyard.llm.words import Words

HASH_BITS = 57
CHUNK_BYTES = 4 << 20
ROW_BYTES = 64
CHUNKS_PER_BUCKET = 3


def build_ordered_shingle_sets(
    docs: DataFrame, size: int, threshold: Fraction
) -> DataFrame:
    """Build each document's shingle set for a prefix-filtered similarity join at `threshold`.

    Returns `doc_id`, `text_hash`, `n_shingles` and four join columns:

    - `node`: a hash of the whole set.
    - `shared`: the sorted tokens that also occur in other rows, packed as 64-bit integers.
    - `unique`: the number of remaining tokens, which sort before the shared ones.
    - `prefix`: the shared tokens within the set's prefix.

    Two sets can reach the threshold only if their prefixes overlap, so all four are null if the prefix has no shared
    token.
    """
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    total_bytes = texts.agg(
        F.sum(coalesce(octet_length("text"), lit(0)).cast("bigint") + ROW_BYTES)
    ).first()[0]
    num_chunks = max(
        ceil((total_bytes or 0) / CHUNK_BYTES),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    shingler = _Shingler(size, threshold, ceil(num_chunks / CHUNKS_PER_BUCKET))

    chunk_id = pmod(F.hash("doc_id", "text"), lit(num_chunks))
    texts = texts.withColumns({"text_hash": xxhash64("text"), "chunk": chunk_id})
    partial_counts = map_groups(
        texts,
        "chunk",
        shingler.ask,
        "chunk INT, bucket INT, cells BINARY, counts BINARY",
    )
    levels = map_groups(
        partial_counts,
        "bucket",
        _compute_frequency_levels,
        "chunk INT, bucket INT, rarities BINARY",
    )
    ddl = "doc_id LONG, text_hash LONG, n_shingles LONG, node LONG, shared BINARY, unique LONG, prefix ARRAY<LONG>"
    return map_cogroups(texts, levels, ["chunk"], shingler.order, ddl)


def compute_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's `size`-word shingles, after ASCII lowercasing.

    A text with fewer than `size` words produces a single shingle, and a text with no words produces none.
    """
    words = Words.of(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocab_bytes), np.uint64)
    # Zero-pad each text so that shingles never span two texts and short texts still fill one shingle.
    padded = np.insert(word_hashes[words.codes], np.repeat(words.bounds[1:], size), 0)
    hashes = np.zeros(len(padded) - size, np.uint64)
    for offset in range(size):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 29
    hashes = (hashes >> (64 - HASH_BITS)).view(np.int64)
    starts = words.bounds[:-1] + size * np.arange(len(texts))
    lengths = np.diff(words.bounds)
    ends = starts + np.maximum(lengths - size + 1, lengths > 0)
    return [
        _deduplicate_sorted(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


@dataclass(frozen=True)
class _Shingler:
    size: int
    threshold: Fraction
    buckets: int

    def ask(self, texts: pa.Table) -> Columns:
        hashes = np.concatenate(
            compute_shingle_sets(texts["text"].combine_chunks(), self.size)
        )
        cells, counts = np.unique(self._cells(hashes), return_counts=True)
        offsets = np.flatnonzero(np.diff(cells >> 32, prepend=-1, append=-1))
        chunk_id = texts["chunk"][0].as_py()
        bucket_ids = cells >> 32
        cells, counts = cells.astype("<u4"), counts.astype("<u4")
        return rows_to_columns(
            (
                chunk_id,
                bucket_ids[start],
                cells[start:end].tobytes(),
                counts[start:end].tobytes(),
            )
            for start, end in pairwise(offsets.tolist())
        )

    def order(self, texts: pa.Table, bucket_levels: pa.Table) -> Columns:
        shingle_sets = compute_shingle_sets(texts["text"].combine_chunks(), self.size)
        hashes = np.concatenate(shingle_sets)
        sizes = list(map(len, shingle_sets))
        _, cell_indices = np.unique(self._cells(hashes), return_inverse=True)
        levels = _unpack_binary_column(
            bucket_levels.sort_by("bucket")["rarities"], np.uint8
        )[cell_indices]
        tokens = levels.astype(np.int64) << HASH_BITS | hashes
        join_columns = rows_to_columns(
            self._parts(tokens[start:end])
            for start, end in pairwise(lengths_to_offsets(sizes).tolist())
        )
        return texts["doc_id"], texts["text_hash"], sizes, *join_columns

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to a counter cell: a bucket id and a 32-bit key within that bucket.

        Collisions only overestimate a shingle's frequency, and do so consistently across chunks.
        """
        return (
            (hashes >> 32) * self.buckets >> (HASH_BITS - 32)
        ) << 32 | hashes & 0xFFFFFFFF

    def _parts(self, tokens: np.ndarray) -> tuple:
        shared = tokens[tokens >= 1 << HASH_BITS]
        shared_prefix_len = len(shared) - ceil(self.threshold * len(tokens)) + 1
        if shared_prefix_len <= 0 or not len(tokens):
            return None, None, None, None
        shared.sort()
        set_hash = xxh3_64_intdigest(np.sort(tokens)) - (1 << 63)
        return (
            set_hash,
            shared.astype("<i8").tobytes(),
            len(tokens) - len(shared),
            shared[:shared_prefix_len],
        )


def _compute_frequency_levels(questions: pa.Table) -> Columns:
    """Sum partial counts into log-scale levels: 0 for a shingle in one row, plus 2 each time the row count doubles."""
    _, cell_indices = np.unique(
        _unpack_binary_column(questions["cells"], "<u4"), return_inverse=True
    )
    frequencies = np.bincount(
        cell_indices, _unpack_binary_column(questions["counts"], "<u4")
    )
    levels = np.minimum(2 * np.log2(frequencies), 63).astype(np.uint8)[cell_indices]
    offsets = lengths_to_offsets(
        pc.binary_length(questions["cells"]).to_numpy() // 4
    ).tolist()
    return (
        questions["chunk"],
        questions["bucket"],
        [levels[start:end].tobytes() for start, end in pairwise(offsets)],
    )


def _unpack_binary_column(column: pa.ChunkedArray, dtype: str | type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
