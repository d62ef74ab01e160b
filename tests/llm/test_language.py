import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from reelyard.llm import jobs
from reelyard.llm.language import LanguageModel, fit_linear_svm
from tests.llm.corpora import SYLLABLES, fetch_rows, prose, table, write_corpus
from tests.support.tables import to_multiset, create_df


def make_labelled_documents(count):
    rng = random.Random(count)
    return [
        (n, prose(rng, 30, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * count)
    ]


def identify(spark, model, *texts):
    df = create_df(spark, [(text,) for text in texts], "text STRING")
    return [tuple(row[0]) for row in df.select(model.identify(col("text"))).collect()]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_documents(40)
    edge_cases = [
        rows[0],
        (None, rows[1][1], "de"),
        (900, None, "en"),
        (901, "123", "zz"),
    ]
    edge_cases += [(902, "abc", None), (903, "a", "und")]
    return LanguageModel.fit(
        table(spark, "documents", rows + edge_cases), per_language=30
    )


def test_trains_svms_between_families_and_within_each_family(model):
    assert model.families == [("de", "en", "nl"), ("es", "fr"), ("xx",)]
    assert len(model.machines) == 3 + 3 + 1 and (("en",), ("nl",)) in model.machines


def test_identifies_unseen_texts_case_insensitively(spark, model):
    rows = make_labelled_documents(10)
    predictions = identify(
        spark, model, *(text.upper() if n % 4 == 0 else text for n, text, _ in rows)
    )
    assert [lang for lang, _ in predictions] == [row[2] for row in rows]
    assert all(0.8 < score <= 1 for _, score in predictions)


def test_classifies_long_text_without_truncation(spark, model):
    rng = random.Random(0)
    assert (
        identify(
            spark, model, f"{prose(rng, 30_000, 'en')} {prose(rng, 200_000, 'fr')}"
        )[0][0]
        == "fr"
    )


def test_texts_without_letters_are_undetermined_and_unknown_scripts_have_low_confidence(
    spark, model
):
    *undetermined, (lang, score) = identify(
        spark, model, None, "", " \n", "12 ! € 😀", "漢字"
    )
    assert undetermined == [("und", 0.0)] * 4
    assert lang in SYLLABLES and score == pytest.approx(0.5, abs=0.05)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([(1, "abc", None)], ("und", 0.0)), ([(1, "abc", "en")], ("en", 1.0))],
)
def test_fit_with_zero_or_one_language(spark, rows, expected):
    assert identify(
        spark, LanguageModel.fit(table(spark, "documents", rows)), "word"
    ) == [expected]


def test_scales_to_many_languages_with_few_svms_per_language(spark):
    # The extra language labels and their texts are synthetic.
    rng = random.Random(0)
    rare_language_rows = [
        (1000 + n, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz  ", k=200)), f"q{n}")
        for n in range(120)
    ]
    model = LanguageModel.fit(
        table(spark, "documents", make_labelled_documents(20) + rare_language_rows)
    )
    rows = make_labelled_documents(5) + rare_language_rows
    assert [lang for lang, _ in identify(spark, model, *(row[1] for row in rows))] == [
        row[2] for row in rows
    ]
    assert len(model.machines) < 8 * len(rare_language_rows)


def test_svm_solver_converges_on_overlapping_classes():
    signed_features = np.random.default_rng(0).normal(0.2, 0.4, (200, 5))

    def loss(weights):
        return (
            weights @ weights / 2
            + np.square(np.maximum(1 - signed_features @ weights, 0)).sum()
        )

    reference_weights = np.zeros(5)
    for _ in range(5000):
        reference_weights -= 0.002 * (
            reference_weights
            - 2
            * np.maximum(1 - signed_features @ reference_weights, 0)
            @ signed_features
        )
    assert loss(fit_linear_svm(signed_features, 1.0)) == pytest.approx(
        loss(reference_weights), rel=0.01
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(fetch_rows(sample_dir, "SELECT doc_id, lang FROM documents"))
    rows = jobs.identify_languages(spark, sample_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert (
        len(rows) == len(labels)
        and len(is_correct) > len(rows) / 4
        and np.mean(is_correct) >= 0.98
    )


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path_factory):
    def predict(rows):
        return jobs.identify_languages(
            spark, write_corpus(tmp_path_factory.mktemp("in"), documents=rows)
        ).collect()

    baseline = predict(make_labelled_documents(8))
    held_out_ids = {row.doc_id for row in baseline if row.held_out}
    assert to_multiset(
        predict(
            [
                (n, text, "it" if n in held_out_ids else lang)
                for n, text, lang in make_labelled_documents(8)
            ]
        )
    ) == to_multiset(baseline)
