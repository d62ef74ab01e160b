"""Tests for each job's output schema on empty input tables."""

import pytest

import corpus_pipeline
from reelyard import cli
from reelyard.llm import jobs
from tests.llm.corpora import write_corpus
from tests.support.side_by_side import run_selected_cases

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
HITS_SCHEMA = "query_id bigint, rank int, vec_id bigint"
VERDICTS_SCHEMA = (
    "page_id bigint, host string, path string, rule string, verdict string"
)
EXPECTED_SCHEMAS = {
    "write_token_ids": "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    "pack_documents": PIECES_SCHEMA,
    "exact_neighbours": f"{HITS_SCHEMA}, score bigint",
    "approximate_neighbours": f"{HITS_SCHEMA}, score double, window bigint, sample_recall double",
    "mix_sources": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, copies int",
    "identify_languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "filter_urls": f"{VERDICTS_SCHEMA}, trust double, distrust double",
    "group_similar_documents": "doc_id bigint, n_shingles bigint, component_id bigint",
    "score_quality": "doc_id bigint, held_out boolean, score double, predicted int",
    "extract_articles": "page_id bigint, url string, text string, n_chars bigint",
    "pipeline": f"{PIECES_SCHEMA}, ids array<int>",
}
JOBS = cli.discover_jobs([jobs]) | {"pipeline": corpus_pipeline.run}


@pytest.fixture(scope="module")
def from_nothing(request, spark, tmp_path_factory):
    folder = write_corpus(tmp_path_factory.mktemp("empty"))

    def run_job(name):
        result_df = JOBS[name](spark, folder)
        return ", ".join(map(" ".join, result_df.dtypes)), result_df.collect()

    return run_selected_cases(request, run_job)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows_with_expected_schema(from_nothing, name):
    assert from_nothing[name].result() == (EXPECTED_SCHEMAS[name], [])
