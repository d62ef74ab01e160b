import random
import string
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from reelyard.llm import jaccard, jobs, shingles
from reelyard.llm.definitions import definition
from reelyard.llm.jaccard import (
    drop_near_duplicates,
    hamming_lower_bound,
    find_similar_groups,
    find_similar_pairs,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, fetch_rows, prose, table, split_words
from tests.support.graphs import both_ways, shortest_distances_from, build_adjacency
from tests.support.tables import to_multiset

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def compute_sets_and_similar_pairs(rows, size, threshold_percent):
    def build_shingle_set(text):
        words = split_words((text or "").translate(LOWER_CASE))
        return {
            tuple(words[n : n + size])
            for n in range(max(len(words) - size + 1, bool(words)))
        }

    shingle_sets = [build_shingle_set(row[1]) for row in rows]
    pairs = combinations(enumerate(shingle_sets), 2)
    return shingle_sets, [
        (m, n)
        for (m, a), (n, b) in pairs
        if a & b and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def brute_force_near_duplicates(rows, size, threshold_percent):
    shingle_sets, links = compute_sets_and_similar_pairs(rows, size, threshold_percent)
    adjacency = build_adjacency(both_ways(links))
    components = (
        {rows[m][0] for m in (n, *shortest_distances_from(adjacency, n))} - {None}
        for n in range(len(rows))
    )
    return [
        (row[0], len(shingle_set), min(component, default=None))
        for row, shingle_set, component in zip(rows, shingle_sets, components)
    ]


def apply_random_edits(rng, text, edit_count, vocabulary):
    words = text.split()
    for _ in range(edit_count):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = rng.choices(
            vocabulary, k=rng.randint(0, 1)
        )
    return " ".join(words)


def make_near_duplicate_texts(seed):
    """Generate near-duplicate clusters by editing earlier texts, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    vocabulary = [f"w{n}" for n in range(60)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(15, 90))) for _ in range(6)]
    for _ in range(260):
        texts.append(
            apply_random_edits(rng, rng.choice(texts), rng.randint(1, 6), vocabulary)
        )
    long_text = prose(rng, 8000)
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB ",
        "b a",
        "É",
        "é",
        long_text,
        apply_random_edits(rng, long_text, 40, vocabulary),
    ]
    rows = list(zip(rng.sample(range(-99, 999), len(texts)), texts))
    return [
        *rows,
        rows[0],
        (rows[1][0], "a second text with this id"),
        (None, rows[2][1]),
        (None, "alone"),
    ]


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (2, 80), (1, 90)])
def test_similar_groups_match_brute_force(spark, monkeypatch, size, percent):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 7)
    monkeypatch.setattr(shingles, "CHUNK_BYTES", 10_000)
    rows = make_near_duplicate_texts(size)
    groups_df = find_similar_groups(
        table(spark, "documents", rows), size, percent / 100
    )
    assert to_multiset(groups_df) == to_multiset(
        brute_force_near_duplicates(rows, size, percent)
    )


def test_similar_pairs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 7)
    rows = [(n, text) for n, (_, text) in enumerate(make_near_duplicate_texts(3))]
    shingle_sets, links = compute_sets_and_similar_pairs(rows, 2, 80)
    result = find_similar_pairs(table(spark, "documents", rows), 2, 0.8)
    set_ids = {row.doc_id: row.set_id for row in result.members.collect()}
    expected = {
        (
            *sorted([set_ids[m], set_ids[n]]),
            len(shingle_sets[m] & shingle_sets[n])
            / len(shingle_sets[m] | shingle_sets[n]),
        )
        for m, n in links
    }
    assert all((src == dst) == (similarity == 1) for src, dst, similarity in expected)
    assert to_multiset(result.links) == to_multiset(
        link for link in expected if link[2] < 1
    )


@pytest.mark.parametrize(
    "rows", [make_near_duplicate_texts(5), []], ids=["odd rows", "no rows"]
)
def test_links_are_counted_for_every_row(spark, rows):
    _, links = compute_sets_and_similar_pairs(rows, 3, 80)
    link_counts_df = (
        find_similar_pairs(table(spark, "documents", rows), 3, 0.8)
        .per_document()
        .select("doc_id", "n_links")
    )
    assert to_multiset(link_counts_df) == to_multiset(
        (row[0], sum(n in link for link in links)) for n, row in enumerate(rows)
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, shingle_count):
        return " ".join(f"{prefix}{n}" for n in range(shingle_count + 3))

    rows = [
        (1, make_text("a", 20)),
        (2, make_text("a", 17)),
        (3, make_text("b", 100)),
        (4, make_text("b", 84)),
    ]
    groups_df = find_similar_groups(table(spark, "documents", rows), 4, 0.85)
    assert to_multiset(groups_df) == to_multiset(
        [(1, 20, 1), (2, 17, 1), (3, 100, 3), (4, 84, 4)]
    )


def test_large_near_duplicate_cluster_has_bounded_and_unique_comparisons(
    spark, as_on_a_cluster, monkeypatch
):
    rng = random.Random(0)
    compared_pairs = []
    original_verify = jaccard._verified

    def record_and_verify(pairs_df, *args):
        compared_pairs.extend(pairs_df.select("src", "dst").collect())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", record_and_verify)
    original_text = prose(rng, 200)
    rows = [
        (n, apply_random_edits(rng, original_text, 2, [f"new{n}"])) for n in range(2000)
    ]
    assert {
        row.component_id
        for row in find_similar_groups(table(spark, "documents", rows)).collect()
    } == {0}
    assert len(set(compared_pairs)) == len(compared_pairs) < 5 * len(rows)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = prose(random.Random(0), 100)
    expected = [
        (3, text),
        (7, "twice"),
        (8, None),
        (9, None),
        (None, "alone"),
        (3, "a second text with this id"),
    ]
    duplicates = [
        (4, text.upper()),
        (5, f"{text} more"),
        (None, text),
        (7, "twice"),
        (8, None),
    ]
    docs_df = table(spark, "documents", expected + duplicates)
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns and to_multiset(
        result_df
    ) == to_multiset(table(spark, "documents", expected))


@settings(database=None)
@given(*[strategies.sets(strategies.integers(0, 40))] * 2, strategies.integers(0, 6))
def test_suffix_filter_never_overestimates_hamming_distance(x, y, depth):
    bound = hamming_lower_bound(np.array(sorted(x)), np.array(sorted(y)), depth)
    assert abs(len(x) - len(y)) <= bound <= len(x ^ y)
    assert depth < 6 or bound == len(x ^ y)


def test_sample_document_groups_match_sql_definition(spark, sample_dir):
    expected = fetch_rows(sample_dir, definition("group_similar_documents"))
    assert to_multiset(jobs.group_similar_documents(spark, sample_dir)) == to_multiset(
        expected
    )
