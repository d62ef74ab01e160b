from datetime import date
from fractions import Fraction

import pytest

from reelyard.cli import build_parser, main
from reelyard.sources.warehouse import Warehouse


@pytest.mark.parametrize(
    ("arguments", "option", "value"),
    [
        ("purchase_batch --run-day 2024-08-01", "run_day", date(2024, 8, 1)),
        ("recommend_episodes --user-ids 50 138", "user_ids", [50, 138]),
        ("recommend_episodes", "user_ids", None),
        ("load_story_graph --no-line-breaks", "line_breaks", False),
        ("episode_pair_paths --routes any", "routes", ["any"]),
        ("similar_episode_pairs --threshold 0.75", "threshold", Fraction(3, 4)),
    ],
)
def test_options_are_parsed_as_job_parameter_types(arguments, option, value):
    assert (
        getattr(
            build_parser().parse_args([*arguments.split(), "--input-dir", "in"]), option
        )
        == value
    )


def test_job_runs_from_command_line(spark, odd_dir, tmp_path):
    path_args = [
        "--input-dir",
        odd_dir,
        "--output-dir",
        f"{tmp_path}/books",
        "--save-to",
        f"{tmp_path}/plan",
    ]
    main(["replenish_inventory", *path_args, "--run-day", "2024-12-30"])
    reorder_plan = spark.read.parquet(f"{tmp_path}/plan").collect()
    assert {row.date_expected for row in reorder_plan} == {date(2025, 1, 6)}
    assert Warehouse(spark, f"{tmp_path}/books").read("reorders").count() == len(
        reorder_plan
    )


def test_run_without_output_dir_prints_output_path(spark, odd_dir, capsys):
    main(["low_stock_ranked", "--input-dir", odd_dir])
    output_dir = capsys.readouterr().err.partition("trial run into ")[2].strip()
    assert Warehouse(spark, output_dir).table_names == ["inventory_without_ratio"]
