"""Check that every batch job expressible in SQL produces the same result as its SQL definition."""

import pytest

from reelyard.cli import discover_jobs
from reelyard.definitions import load_job_queries
from tests.support.side_by_side import run_selected_cases
from tests.support.tables import CLUSTER_LIKE_CONF, assert_matches_sql, settings

SQL_DEFINITIONS = load_job_queries("store", "graph")


def make_sql_comparison(spark, input_dir):
    return lambda name: assert_matches_sql(
        discover_jobs()[name](spark, input_dir), input_dir, SQL_DEFINITIONS[name]
    )


@pytest.fixture(scope="module")
def on_realistic_tables(request, spark, sample_dir):
    return run_selected_cases(request, make_sql_comparison(spark, sample_dir))


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_dir):
    with settings(spark, CLUSTER_LIKE_CONF):
        return run_selected_cases(request, make_sql_comparison(spark, odd_dir))


@pytest.mark.parametrize("name", sorted(SQL_DEFINITIONS))
def test_matches_sql_on_sample_data(on_realistic_tables, name):
    on_realistic_tables[name].result()


@pytest.mark.parametrize("name", sorted(SQL_DEFINITIONS))
def test_matches_sql_on_edge_cases_across_partitions(on_odd_rows, name):
    on_odd_rows[name].result()
