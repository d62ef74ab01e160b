import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from reelyard.llm import jobs
from reelyard.llm.quality import (
    STATISTICS,
    QualityModel,
    fit_isotonic_regression,
    compute_text_statistics,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    fetch_rows,
    junk,
    prose,
    table,
    write_corpus,
)
from tests.support.tables import create_df


def make_labelled_docs(count):
    rng = random.Random(count)
    labels = [(n, int(n % 4 > 0)) for n in range(count)]
    return [
        (n, (prose if label else junk)(rng, rng.randint(10, 400)))
        for n, label in labels
    ], labels


def with_text_statistics(docs_df):
    return docs_df.withColumn("statistics", compute_text_statistics(col("text")))


def score_texts(spark, model, *texts):
    df = create_df(spark, [(text,) for text in texts], "text STRING")
    return [
        row[0]
        for row in df.select(
            model.score(compute_text_statistics(col("text")))
        ).collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs, labels = make_labelled_docs(300)
    docs += [
        (None, "no id"),
        (900, None),
        (901, ""),
        (902, "no label"),
        (903, "odd label"),
    ]
    labels += [
        labels[0],
        (None, 0),
        (900, 1),
        (901, 1),
        (902, None),
        (903, 7),
        (904, 0),
    ]
    return QualityModel.fit(
        with_text_statistics(table(spark, "documents", docs)),
        table(spark, "labels", labels),
    )


def test_computes_statistics_for_short_text(spark):
    (row,) = with_text_statistics(
        create_df(spark, [("Go go go 12!\nab\nab",)], "text STRING")
    ).collect()
    ratios = dict(zip(STATISTICS[2:], np.square(row.statistics[2:])))
    assert np.expm1(row.statistics[:2]) == pytest.approx([6, 13 / 6])
    byte_counts = {
        "capitals": 1,
        "digits": 2,
        "pauses": 0,
        "exclamations": 1,
        "symbols": 0,
        "line_breaks": 2,
    }
    word_counts = {
        "words_without_letters": 1,
        "commonest_word": 1,
        "stuttered_words": 2,
        "repeated_words": 2,
    }
    expected = {name: count / 18 for name, count in byte_counts.items()} | {
        name: n / 6 for name, n in word_counts.items()
    }
    assert ratios == pytest.approx(
        expected | {"repeated_word_pairs": 0, "repeated_lines": 2 / 16}
    )


def test_weights_match_ridge_solution_over_valid_rows(spark, model):
    docs, labels = make_labelled_docs(300)
    statistics = [
        row.statistics
        for row in with_text_statistics(
            create_df(spark, docs, "doc_id BIGINT, text STRING")
        ).collect()
    ]
    features = model.features(pa.array(statistics))
    targets = np.array([label for _, label in labels])
    expected = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(features.shape[1]),
        (targets - targets.mean()) @ features,
    )
    assert model.weights == pytest.approx(expected, abs=1e-9)


def test_classifies_unseen_junk_and_prose(spark, model):
    docs, labels = make_labelled_docs(80)
    scores = score_texts(spark, model, *(text for _, text in docs))
    assert [int(score >= 0.7) for score in scores] == [label for _, label in labels]


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, model):
    rng = random.Random(0)
    mostly_junk = f"{prose(rng, 100)} {'!! '.join(prose(rng, 900).upper().split())}"
    scores = score_texts(
        spark, model, *EDGE_CASE_TEXTS, prose(rng, 200_000), mostly_junk
    )
    assert (
        scores[:3] == [0, 0, 0]
        and all(0 <= score <= 1 for score in scores)
        and scores[-1] < 0.5
    )


def test_conflicting_labels_calibrate_to_positive_rate(spark):
    docs = [
        (n, "one kind of text" if n < 400 else "#### 1 1 1 ####") for n in range(800)
    ]
    labels = [(n, int(n % 10 < (8 if n < 400 else 3))) for n in range(800)]
    model = QualityModel.fit(
        with_text_statistics(table(spark, "documents", docs)),
        table(spark, "labels", labels),
    )
    assert score_texts(spark, model, docs[0][1], docs[-1][1]) == pytest.approx(
        [0.8, 0.3], abs=0.01
    )


@pytest.mark.parametrize(("labels", "expected"), [([], 1.0), ([(1, 0)], 0.0)])
def test_fit_with_zero_or_one_label(spark, labels, expected):
    model = QualityModel.fit(
        with_text_statistics(table(spark, "documents", [(1, "a b")])),
        table(spark, "labels", labels),
    )
    assert score_texts(spark, model, "some words", None) == [expected, 0.0]


def test_isotonic_regression_pools_adjacent_violators_by_weight():
    totals = np.array([0.0, 3, 0, 1, 2])
    counts = np.array([1.0, 3, 1, 2, 2])
    assert fit_isotonic_regression(totals, counts) == pytest.approx(
        [0, *[2 / 3] * 3, 1]
    )


def test_per_class_recall_on_held_out_documents(spark, sample_dir):
    labels = dict(fetch_rows(sample_dir, "SELECT doc_id, quality FROM labels"))
    rows = jobs.score_quality(spark, sample_dir).collect()
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    def run_scoring(labels):
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("in"), documents=docs, labels=labels
        )
        return sorted(jobs.score_quality(spark, corpus_dir).collect())

    docs, labels = make_labelled_docs(40)
    baseline = run_scoring(labels)
    flipped = run_scoring(
        [(n, label ^ row.held_out) for (n, label), row in zip(labels, baseline)]
    )
    assert [row.score for row in flipped] == pytest.approx(
        [row.score for row in baseline], abs=1e-8
    )
