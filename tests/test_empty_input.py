"""Check that batch jobs handle empty input tables without failing or producing spurious rows."""

import inspect

import pytest

from reelyard.cli import discover_jobs
from tests.support.side_by_side import run_selected_cases

CSV_JOBS = {"load_viewer_graph", "load_story_graph", "inspect_csv_delivery"}
PARQUET_JOBS = [
    name
    for name, job in discover_jobs().items()
    if name not in CSV_JOBS and "inbox_dir" not in inspect.signature(job).parameters
]
EMPTY_INPUT_ROW_COUNTS = {
    "catalogue_size": 1,
    "profile_source_files": 33,
    "evaluate_recommendation_depths": 3,
}


@pytest.fixture(scope="module")
def rows_from_nothing(request, spark, empty_dir):
    return run_selected_cases(
        request, lambda name: discover_jobs()[name](spark, empty_dir).collect()
    )


@pytest.mark.parametrize("name", PARQUET_JOBS)
def test_empty_input_returns_expected_row_count(rows_from_nothing, name):
    assert len(rows_from_nothing[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
