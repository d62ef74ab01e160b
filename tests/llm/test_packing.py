import random
import struct
import zlib
from collections import Counter
from itertools import combinations
from math import ceil

import pytest

from reelyard.llm import jobs
from reelyard.llm.corpus import load_encoder
from reelyard.llm.packing import (
    bin_count,
    solve_subset_sum,
    pack,
    plan_bins,
    assemble_sequences,
)
from tests.llm.corpora import make_edge_case_documents, table
from tests.support.tables import to_multiset

CAPACITY = 128


@pytest.mark.parametrize("seed", range(20))
def test_subset_sum_matches_brute_force(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(3, 25) for _ in range(7)]
    capacity = rng.randint(0, 50)
    selected = solve_subset_sum(sorted(set(lengths)), Counter(lengths), capacity)
    assert Counter(selected) <= Counter(lengths)
    assert sum(selected) == max(
        sum(subset)
        for n in range(8)
        for subset in combinations(lengths, n)
        if sum(subset) <= capacity
    )


@pytest.mark.parametrize("times", [1, 10**9])
def test_finds_optimal_packing_where_first_fit_wastes_a_bin(times):
    plan = plan_bins({3: 2 * times, 2: 4 * times}, 7)
    assert plan == [({3: 1, 2: 2}, 2 * times)]


@pytest.mark.parametrize("seed", range(10))
def test_plan_assigns_every_chunk_exactly_once(seed):
    rng = random.Random(seed)
    counts = Counter(rng.randint(rng.choice([1, 30]), 100) for _ in range(300))
    plan, assigned = plan_bins(counts, 100), Counter()
    for pattern, num_bins in plan:
        assert sum(pattern.elements()) <= 100
        assigned.update({length: count * num_bins for length, count in pattern.items()})
    assert assigned == counts and bin_count(plan) <= counts.total()


def test_edge_case_documents_are_chunked_and_packed_contiguously(
    spark, as_on_a_cluster, plain_ids
):
    rows = [
        *make_edge_case_documents(),
        (-70, "a " * (CAPACITY - 1)),
        (-71, "a " * CAPACITY),
    ]
    packed_df = pack(table(spark, "documents", rows), load_encoder(1), CAPACITY)
    expected = []
    for doc_id, text in rows:
        ids = [*plain_ids(text), 1]
        for chunk_index, start in enumerate(range(0, len(ids), CAPACITY)):
            tokens = ids[start : start + CAPACITY]
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(tokens),
                    zlib.crc32(struct.pack(f"<{len(tokens)}I", *tokens)),
                    tokens,
                )
            )
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert to_multiset((*chunk[:5], chunk.ids) for chunk in chunks) == to_multiset(
        expected
    )
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[chunk.offset : chunk.offset + chunk.length] == chunk.ids
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id
    assert len({(chunk.sequence_id, chunk.offset) for chunk in chunks}) == len(chunks)
    assert max(len(sequence.ids) for sequence in sequences.values()) == CAPACITY
    assert len(sequences) <= 1.01 * sum(chunk.length for chunk in chunks) / CAPACITY


def test_sample_documents_pack_into_minimum_number_of_sequences(spark, sample_dir):
    chunks = jobs.pack_documents(spark, sample_dir).collect()
    assert len({chunk.sequence_id for chunk in chunks}) == ceil(
        sum(chunk.length for chunk in chunks) / 4096
    )
