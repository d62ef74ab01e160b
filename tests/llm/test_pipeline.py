import random
from collections import Counter

import pytest

from corpus_pipeline import STAGES
from reelyard.operators.lineage import stored
from tests.llm.corpora import junk, prose, table, write_corpus
from tests.support.tables import to_multiset

CLEAN = range(120)
JUNK = range(200, 260)
NUMBERS = range(300, 320)
COPIES = range(400, 404)
BLANK = range(500, 503)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    """Run the pipeline on a corpus that exercises every stage and return the output rows by stage name."""
    rng = random.Random(0)
    langs = ["en", "de", "fr", "es"]
    sources = ["a", "b", "c", None, "c", "c"]
    lengths = {n: rng.randint(60, 300) for n in CLEAN} | {9: 4000}
    rows = [
        (n, prose(rng, lengths[n], langs[n % 4]), langs[n % 4], sources[n % 6])
        for n in CLEAN
    ]
    rows[5] = (*rows[5][:2], None, None)
    rows += [(n, junk(rng, rng.randint(60, 300)), "en", "a") for n in JUNK]
    rows += [
        (n, " ".join(str(rng.randrange(9999)) for _ in range(80)), None, "a")
        for n in NUMBERS
    ]
    rows += [(n, rows[n % 2][1] + " more" * (n % 3), *rows[n % 2][2:]) for n in COPIES]
    rows += [*zip(BLANK, [None, "", " "]), rows[7], (None, prose(rng, 100), "en", "a")]
    labels = [(n, int(n not in JUNK)) for n in (*CLEAN[:90], *JUNK[:45], *NUMBERS)]
    corpus_dir = write_corpus(tmp_path_factory.mktemp("corpus"), labels=labels)
    docs_df = table(spark, "documents", rows)
    results = {"input": docs_df.collect()}
    for name, stage in STAGES:
        docs_df = stored(stage(spark, docs_df, corpus_dir))
        results[name] = docs_df.collect()
    return results


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_quality_stage_drops_junk_and_blank_texts(after):
    assert ids(after["quality"]) == Counter([*CLEAN, *NUMBERS, *COPIES, 7, None])


def test_language_stage_drops_texts_with_undetermined_language(after):
    assert ids(after["language"]) == Counter([*CLEAN, *COPIES, 7, None])


def test_deduplication_keeps_one_document_per_cluster(after):
    assert ids(after["near_duplicates"]) == Counter([*CLEAN, None])


def test_mixing_upsamples_high_weight_and_downsamples_low_weight_sources(after):
    input_counts, mixed_counts = (
        Counter(row.source for row in after[stage])
        for stage in ("near_duplicates", "mixing")
    )
    assert (
        mixed_counts["a"] > 2 * input_counts["a"]
        and mixed_counts["c"] < input_counts["c"] / 2
    )


@pytest.mark.parametrize("stage", [name for name, _ in STAGES[:-1]])
def test_rows_pass_through_unchanged(after, stage):
    assert after[stage][0].asDict().keys() == after["input"][0].asDict().keys()
    assert to_multiset(after[stage]).keys() <= to_multiset(after["input"]).keys()


def test_packing_preserves_all_tokens_of_mixed_documents(after, plain_ids):
    expected = Counter(
        (row.doc_id, token)
        for row in after["mixing"]
        for token in (*plain_ids(row.text), 1)
    )
    assert (
        Counter(
            (chunk.doc_id, token) for chunk in after["packing"] for token in chunk.ids
        )
        == expected
    )
    assert max(chunk.offset + chunk.length for chunk in after["packing"]) == 4096
