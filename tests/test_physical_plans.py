"""Check the physical plan properties that job performance depends on at scale."""

import re

import pytest

from reelyard.graph import references
from reelyard.graph.recommendations import recommend_episodes
from reelyard.plans import store_reports
from reelyard.plans.folders import open_graph
from tests.support.tables import (
    SMALL_PARTITIONS_CONF,
    get_executed_plan,
    settings,
    write_tables,
)


def test_month_and_age_filters_are_pushed_down(spark, odd_dir):
    pushed_filters = " ".join(
        re.findall(
            r"PushedFilters: .*",
            get_executed_plan(store_reports.best_customers(spark, odd_dir)),
        )
    )
    assert (
        "GreaterThanOrEqual(orderdate,2024-06-01), LessThan(orderdate,2024-07-01)"
        in pushed_filters
    )
    assert "GreaterThan(age,50)" in pushed_filters


def test_unused_columns_are_pruned_and_key_is_parsed_once(spark, odd_dir):
    plan = get_executed_plan(
        open_graph(spark, odd_dir).episodes.where("episode_id > 3").select("title")
    )
    assert set(re.findall(r"ReadSchema: (.*)", plan)) == {
        "struct<row_no:bigint,number_overall:string,title:string>"
    }
    assert "RLIKE" in plan and not re.search(r"Condition : .*RLIKE", plan)


def test_recommendations_apply_window_group_limit_before_shuffle(
    spark, odd_dir, as_on_a_cluster
):
    plan = get_executed_plan(recommend_episodes(open_graph(spark, odd_dir)))
    assert "row_number(), 5, Partial" in plan and "row_number(), 1, Partial" in plan
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "analysis", [references.reference_details, references.described_links]
)
def test_hot_reference_key_triggers_skew_join(
    spark, as_on_a_cluster, tmp_path, analysis
):
    mentions = [(n, "hot" if n % 10 else str(n), "1", str(n)) for n in range(4000)]
    input_dir = write_tables(
        tmp_path,
        episode_rows=[(n, str(n)) for n in range(4000)],
        reference_rows=mentions,
    )
    with settings(spark, SMALL_PARTITIONS_CONF):
        plan = get_executed_plan(analysis(open_graph(spark, input_dir)))
    assert re.search(r"Join\(skew=true\).*\nLeft keys \[1\]: \[reference_id", plan)
