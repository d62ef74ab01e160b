import pytest

from reelyard.cli import discover_jobs
from reelyard.definitions import load_job_queries
from reelyard.plans import episodes, graph_loads
from reelyard.sources.folders import ParquetFolder, write_csv
from reelyard.sources.schemas import RECORD_COLUMNS
from reelyard.sources.warehouse import Warehouse
from tests.support.stops import stopped_at_commit
from tests.support.tables import assert_matches_sql, to_multiset, write_tables


def convert_to_csv(spark, parquet_dir, csv_dir, separator=","):
    for name in RECORD_COLUMNS:
        write_csv(
            ParquetFolder(spark, parquet_dir)[name], f"{csv_dir}/{name}.csv", separator
        )
    return str(csv_dir)


def read_stored_rows(spark, folder, table, *columns):
    return to_multiset(Warehouse(spark, folder).read(table).select(*columns or "*"))


def read_all_tables(spark, folder):
    return {
        table: read_stored_rows(spark, folder, table)
        for table in Warehouse(spark, folder).table_names
    }


@pytest.fixture(scope="module")
def odd_csv(spark, odd_dir, tmp_path_factory):
    return convert_to_csv(spark, odd_dir, tmp_path_factory.mktemp("csv"), ";")


@pytest.fixture(scope="module")
def whole_graph(spark, odd_csv, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("graph"))
    graph_loads.load_viewer_graph(spark, odd_csv, folder, ";")
    graph_loads.load_story_graph(spark, odd_csv, folder, ";")
    return folder


@pytest.mark.parametrize(
    "name",
    [
        "catch_up_lists",
        "costar_coverage",
        "cowriter_topics",
        "derive_reference_links",
        "episode_waits",
        "favourite_episode_scores",
        "suggest_friends",
        "weighted_similar_episodes",
    ],
)
def test_analyses_on_stored_graph_match_sql_on_source_records(
    spark, odd_dir, whole_graph, name
):
    assert_matches_sql(
        discover_jobs()[name](spark, whole_graph), odd_dir, load_job_queries()[name]
    )


def test_load_quarantines_records_with_invalid_keys(spark, odd_dir, whole_graph):
    expected_df = graph_loads.rejected_source_rows(spark, odd_dir).where(
        "reason = 'bad_key'"
    )
    assert read_stored_rows(
        spark, whole_graph, "quarantine", *expected_df.columns
    ) == to_multiset(expected_df)


def test_merging_same_files_is_idempotent(spark, odd_csv, whole_graph):
    before = read_all_tables(spark, whole_graph)
    counts = graph_loads.load_story_graph(spark, odd_csv, whole_graph, ";").collect()
    assert {row.added for row in counts} == {0} and all(row.row_count for row in counts)
    assert read_all_tables(spark, whole_graph) == before


def test_rebuild_replaces_existing_graph_atomically(spark, odd_csv, tmp_path):
    initial_dir = write_tables(
        tmp_path / "earlier",
        episode_rows=[(1, "500")],
        reference_rows=[(1, "x", "500", "500")],
    )
    graph_loads.load_episodes(spark, initial_dir, tmp_path / "graph")
    graph_loads.load_references(spark, initial_dir, tmp_path / "graph")
    before = read_all_tables(spark, tmp_path / "graph")
    with stopped_at_commit():
        graph_loads.load_viewer_graph(spark, odd_csv, tmp_path / "graph", ";")
    assert read_all_tables(spark, tmp_path / "graph") == before
    for folder in ("graph", "fresh"):
        graph_loads.load_viewer_graph(spark, odd_csv, tmp_path / folder, ";")
    assert read_all_tables(spark, tmp_path / "graph") == read_all_tables(
        spark, tmp_path / "fresh"
    )


def test_incremental_delivery_merges_into_existing_graph(spark, tmp_path):
    deliveries = [
        {
            "episode_rows": [(1, "1", "kept"), (2, "9", "nine")],
            "character_rows": [(1, "1", "Ann", "X")],
            "topic_rows": [(1, "7", "kept", "1", "0.1"), (2, "7", "later", "5", "0.1")],
            "reference_rows": [(1, "the bet", None, "9")],
        },
        {
            "episode_rows": [(1, "1", "changed"), (2, "5", "five")],
            "character_rows": [(1, "9", "Ann", "Y")],
            "topic_rows": [
                (1, "7", "changed", "1", "0.10"),
                (2, "7", "changed", "9", "0.2"),
            ],
            "reference_rows": [(1, "the bet", "5", None)],
        },
    ]
    graph_dir = tmp_path / "graph"
    for index, rows in enumerate(deliveries):
        folder = write_tables(tmp_path / str(index), **rows)
        graph_loads.load_story_graph(
            spark, convert_to_csv(spark, folder, folder), graph_dir
        )
    assert read_stored_rows(
        spark, graph_dir, "episodes", "title", "delivery"
    ) == to_multiset([("kept", 1), ("nine", 1), ("five", 2)])
    assert read_stored_rows(spark, graph_dir, "next_episode") == to_multiset(
        [(1, 5), (5, 9)]
    )
    assert read_stored_rows(spark, graph_dir, "characters") == to_multiset(
        [("Ann", "X")]
    )
    assert read_stored_rows(spark, graph_dir, "topics", "label") == to_multiset(
        [("kept",)]
    )
    assert read_stored_rows(
        spark, graph_dir, "topic_links", "episode_id", "score"
    ) == to_multiset([(1, 0.1), (9, 0.2)])
    assert read_stored_rows(spark, graph_dir, "reference_links") == to_multiset(
        [(9, 5)]
    )


def test_actor_is_updated_only_by_new_appearance(spark, tmp_path):
    episode_rows = [(1, "1"), (2, "2"), (3, "3")]
    first_delivery = [
        (1, "1", "Ann", "X"),
        (2, "1", "Ann", "Y"),
        (3, "1", "Bo", "X"),
        (4, "2", "Bo", "Y"),
    ]
    second_delivery = [(1, "1", "Ann", "Z"), (2, "3", "Bo", None)]
    expected = [[("Ann", "X", 1), ("Bo", "Y", 2)], [("Ann", "X", 1), ("Bo", None, 3)]]
    for index, rows in enumerate([first_delivery, second_delivery]):
        folder = write_tables(
            tmp_path / str(index), episode_rows=episode_rows, character_rows=rows
        )
        assert to_multiset(
            graph_loads.load_characters(spark, folder, tmp_path / "graph")
        ) == to_multiset(expected[index])


def test_users_are_appended_once_per_delivery_and_late_arriving_episode_replaces_stub(
    spark, tmp_path
):
    user_rows = [(1, "4", *[None] * 8, "8", None)]
    graph_dir = tmp_path / "graph"
    for _ in range(2):
        users_dir = write_tables(tmp_path / "users", user_rows=user_rows)
        graph_loads.load_users(spark, users_dir, graph_dir)
        graph_loads.load_users(spark, f"{users_dir}/", graph_dir)
    assert read_stored_rows(
        spark, graph_dir, "users", "user_id", "delivery", "is_profile"
    ) == to_multiset([(4, 1, True), (4, 2, False)])
    assert read_stored_rows(
        spark, graph_dir, "episodes", "episode_id", "title", "is_stub"
    ) == to_multiset([(8, None, True)])
    report_df = graph_loads.merge_graph_delivery(
        spark, write_tables(tmp_path / "c", episode_rows=[(1, "8", "t")]), graph_dir
    )
    assert to_multiset(report_df) == to_multiset([(8, 3, "t", None, 0, 0)])
    assert read_stored_rows(
        spark, graph_dir, "episodes", "episode_id", "title", "is_stub"
    ) == to_multiset([(8, "t", False)])


def test_preview_shows_first_record_of_each_file(spark, tmp_path):
    folder = write_tables(tmp_path, friendship_rows=[(9, "1", "2"), (4, " 3", None)])
    preview_df = graph_loads.preview_source_files(spark, folder)
    assert to_multiset(preview_df) == to_multiset(
        [("friendship_rows", 4, '{"id1":" 3","id2":null}')]
    )


def test_named_delivery_is_loaded_once_regardless_of_source_path(spark, tmp_path):
    for subdir in ("here", "there"):
        folder = write_tables(tmp_path / subdir, user_rows=[(1, "4")])
        graph_loads.load_users(spark, folder, tmp_path / "graph", delivery="July")
    assert read_stored_rows(
        spark, tmp_path / "graph", "users", "user_id"
    ) == to_multiset([(4,)])


@pytest.mark.parametrize(
    "name", ["profile_source_files", "rejected_source_rows", "load_characters"]
)
def test_jobs_accept_csv_input(spark, odd_dir, odd_csv, name):
    assert_matches_sql(
        discover_jobs()[name](spark, odd_csv, separator=";"),
        odd_dir,
        load_job_queries()[name],
    )


def test_truncated_record_is_reported_and_quarantined_while_valid_records_load(
    spark, empty_dir, tmp_path
):
    folder = convert_to_csv(spark, empty_dir, tmp_path / "csv")
    # Synthetic topic records: original, duplicate, conflict, missing score, truncated and dangling reference.
    topic_lines = [
        "1,7,a,1,0.5",
        "2,07,a,1.0,0.50",
        "3,7,b,1,0.5",
        "4,7,a,1,",
        "5,8",
        "6,7,,2,1",
    ]
    for name, lines in (
        ("topic_rows", topic_lines),
        ("episode_rows", ["1,1" + "," * 9]),
    ):
        header = ",".join(["row_no", *RECORD_COLUMNS[name]])
        (tmp_path / f"csv/{name}.csv/late.csv").write_text("\n".join([header, *lines]))
    summary_df = graph_loads.inspect_csv_delivery(
        spark, folder, tmp_path / "report"
    ).where("source_table = 'topic_rows'")
    outcomes = [
        (1, "first"),
        (2, "copy"),
        (3, "conflict"),
        (4, "bad_key"),
        (5, "malformed"),
        (6, "dangling"),
    ]
    assert to_multiset(summary_df.select("first_row_no", "outcome")) == to_multiset(
        outcomes
    )
    assert read_stored_rows(
        spark, tmp_path / "report", "delivery_faults", "row_no", "outcome"
    ) == to_multiset(outcomes[2:])
    assert to_multiset(
        graph_loads.load_topics(spark, folder, tmp_path / "graph").select("topic_id")
    ) == to_multiset([(7,)])
    assert (5, "malformed", "5,8") in read_stored_rows(
        spark, tmp_path / "graph", "quarantine", "row_no", "reason", "record"
    )


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (episodes.episode_waits, ["next_episode"]),
        (episodes.season_chain, ["in_season", "next_season", "seasons"]),
        (episodes.derive_reference_links, ["reference_links"]),
    ],
)
def test_derived_edge_tables_match_full_load(
    spark, odd_dir, whole_graph, tmp_path, job, tables
):
    job(spark, odd_dir, tmp_path)
    assert read_all_tables(spark, tmp_path) == {
        table: read_stored_rows(spark, whole_graph, table) for table in tables
    }
