from itertools import product, zip_longest
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from reelyard.llm import jobs, vectors
from reelyard.llm.curve_search import compute_hilbert_keys, find_nearest_by_cosine
from reelyard.llm.definitions import definition
from reelyard.llm.exact_search import quantise_vectors, find_top_inner_products
from tests.llm.corpora import fetch_rows, table
from tests.support.tables import to_multiset

DOUBLES, INTEGERS = (
    f"vec_id BIGINT, embedding ARRAY<{element_type}>"
    for element_type in ("DOUBLE", "BIGINT")
)
INVALID_VECTOR_ROWS = [
    (900, None),
    (910, [1.0, None]),
    (920, [nan, 1.0]),
    (930, [inf]),
    (940, [-inf]),
    (None, [1.0, 1.0]),
]


def dot(a, b):
    return sum(x * y for x, y in zip_longest(a, b, fillvalue=0))


def brute_force_knn(rows, is_query, k, similarity):
    neighbours = []
    for query_id, query_vector in (row for row in rows if is_query(row[0])):
        scores = sorted(
            (-similarity(query_vector, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return neighbours


def cosine(a, b):
    return dot(a, b) / (dot(a, a) * dot(b, b)) ** 0.5


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_exact_search_over_many_blocks_with_ties_and_invalid_rows(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_COMPONENTS", 60)
    rng = np.random.default_rng(0)
    rows = [(n, (rng.integers(-2, 3, 4) * 0.301).tolist()) for n in range(-20, 150)]
    rows += [
        *((n, [0.7] * 4) for n in range(150, 200)),
        rows[20],
        rows[21],
        (200, []),
        (210, [-9.5]),
        *INVALID_VECTOR_ROWS,
    ]
    valid_rows = [
        (vec_id, [floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and isfinite(x) for x in vector)
    ]
    quantised_df = quantise_vectors(table(spark, "embeddings", rows, DOUBLES), 256)
    result_df = find_top_inner_products(
        quantised_df.where("vec_id % 10 = 0"), quantised_df, 5
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_knn(valid_rows, lambda vec_id: vec_id % 10 == 0, 5, dot)
    )


def test_exact_search_with_few_candidates_and_scores_beyond_double_precision(spark):
    rows = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3]), (4, [-(2**30), 0])]
    embeddings_df = table(spark, "embeddings", rows, INTEGERS)
    assert to_multiset(
        find_top_inner_products(embeddings_df, embeddings_df, 5)
    ) == to_multiset(brute_force_knn(rows, bool, 5, dot))


def test_exact_search_raises_on_potential_overflow(spark):
    embeddings_df = table(spark, "embeddings", [(1, [2**40]), (2, [2**40])], INTEGERS)
    with pytest.raises(OverflowError):
        find_top_inner_products(embeddings_df, embeddings_df, 1)


def test_exact_neighbours_match_reference_sql(spark, sample_dir):
    assert to_multiset(jobs.exact_neighbours(spark, sample_dir)) == to_multiset(
        fetch_rows(sample_dir, definition("exact_neighbours"))
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 3), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)), np.uint8)
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(
        np.abs(np.diff(cells[keys.argsort()].astype(int), axis=0)).sum(axis=1)
    ) == {1}


def test_approximate_search_finds_clustered_vectors_in_small_window_despite_duplicates(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(1)
    points = (
        np.repeat(rng.normal(size=(150, 12)), 10, axis=0)
        + 0.1 * rng.normal(size=(1500, 12))
        + 3
    )
    rows = list(enumerate([*points.tolist(), *[points[0].tolist()] * 700], 1000))
    embeddings_df = table(
        spark,
        "embeddings",
        [*rows, rows[0], *INVALID_VECTOR_ROWS, (950, [0.0] * 12), (800, [])],
        DOUBLES,
    )
    actual = find_nearest_by_cosine(
        embeddings_df.where("vec_id % 50 = 0"),
        embeddings_df,
        5,
        curves=8,
        sample_rows=30,
    ).collect()
    expected = brute_force_knn(rows, lambda vec_id: vec_id % 50 == 0, 5, cosine)
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        row[:2] for row in expected
    )
    assert recall(actual, expected) >= 0.9 and actual[0].window <= 20
    assert [row.vec_id for row in sorted(actual) if row.query_id == 3000] == [
        1000,
        2500,
        2501,
        2502,
        2503,
    ]


def test_small_input_returns_all_neighbours_regardless_of_dimension_and_magnitude(
    spark,
):
    embeddings_df = table(
        spark,
        "embeddings",
        [(1, [1e300, 0.0]), (2, [1e-300, 1e-300]), (3, [-2.0]), (4, [-1.0])],
        DOUBLES,
    )
    result_df = find_nearest_by_cosine(
        embeddings_df.where("vec_id = 1"), embeddings_df, 5
    ).drop("window", "sample_recall")
    assert to_multiset(result_df) == to_multiset(
        [(1, 1, 2, 0.5**0.5), (1, 2, 3, -1.0), (1, 3, 4, -1.0)]
    )


def test_approximate_neighbours_have_high_recall_and_exact_scores(spark, sample_dir):
    embeddings = dict(
        fetch_rows(sample_dir, "SELECT vec_id, embedding FROM embeddings")
    )
    actual = sorted(jobs.approximate_neighbours(spark, sample_dir).collect())
    measured_recall = recall(
        actual,
        brute_force_knn(embeddings.items(), lambda vec_id: vec_id % 50 == 0, 5, cosine),
    )
    assert measured_recall >= 0.95 and actual[0].sample_recall == pytest.approx(
        measured_recall
    )
    assert all(
        row.score
        == pytest.approx(
            cosine(embeddings[row.query_id], embeddings[row.vec_id]), abs=1e-14
        )
        for row in actual
    )
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
