import pytest

from reelyard.sources import warehouse as warehouse_module
from reelyard.sources.warehouse import Table, Warehouse
from tests.support.stops import stopped_at_commit
from tests.support.tables import to_multiset, create_df, count_last_commit_rows

PRICES = Table("prices", key=("shelf", "item"), partition_by=("shelf",))
NOTES = Table("notes")


@pytest.fixture
def prices(spark):
    return lambda *rows: create_df(spark, rows, "shelf INT, item STRING, cents BIGINT")


def test_commit_supports_each_write_mode(spark, tmp_path, prices):
    steps = [
        ("append", [], []),
        ("append", [(1, "a", 10)], [(1, "a", 10)]),
        ("insert", [(1, "a", 11), (2, "b", 20)], [(1, "a", 10), (2, "b", 20)]),
        (
            "upsert",
            [(1, "a", None), (1, "c", 30)],
            [(1, "a", None), (2, "b", 20), (1, "c", 30)],
        ),
        ("replace", [(3, "d", 40)], [(3, "d", 40)]),
    ]
    for version, (mode, rows, expected) in enumerate(steps, 1):
        Warehouse(spark, tmp_path).commit(**{mode: {PRICES: prices(*rows)}})
        reopened = Warehouse(spark, tmp_path)
        assert (reopened.version, to_multiset(reopened.read(PRICES))) == (
            version,
            to_multiset(expected),
        )


def test_table_is_compacted_after_many_upserts(spark, tmp_path, prices, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MERGE_FROM", 4)
    warehouse = Warehouse(spark, tmp_path)
    for n in range(4):
        warehouse.commit(upsert={PRICES: prices((1, "a", n), (n, "b", n))})
    assert to_multiset(warehouse.read(PRICES)) == to_multiset(
        [(1, "a", 3), *((n, "b", n) for n in range(4))]
    )
    assert (
        len({path.split("/shelf=")[0] for path in warehouse.read(PRICES).inputFiles()})
        == 1
    )


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path, prices, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MERGE_FROM", 3)
    warehouse = Warehouse(spark, tmp_path)
    unchanged_rows = [(2, str(n), n) for n in range(100)]
    warehouse.commit(append={PRICES: prices((1, "a", 0), *unchanged_rows)})
    base_files = set(warehouse.read(PRICES).inputFiles())
    for n in range(1, 5):
        warehouse.commit(upsert={PRICES: prices((1, "a", n))})
        assert count_last_commit_rows(tmp_path, "prices") == 1
    warehouse.commit(append={PRICES: prices()})
    files = set(warehouse.read(PRICES).inputFiles())
    assert base_files < files and len(files - base_files) == 1
    assert to_multiset(warehouse.read(PRICES)) == to_multiset(
        [(1, "a", 4), *unchanged_rows]
    )
    assert to_multiset(
        warehouse.read(PRICES, keys_of=prices((1,)).select("shelf"))
    ) == to_multiset([(1, "a", 4)])


def test_interrupted_commit_leaves_tables_and_marks_unchanged(spark, tmp_path, prices):
    Warehouse(spark, tmp_path).commit(append={PRICES: prices((1, "a", 10))})
    with stopped_at_commit():
        Warehouse(spark, tmp_path).commit(
            replace={PRICES: prices((2, "b", 1)), NOTES: prices()}, marks={"done": True}
        )
    reopened = Warehouse(spark, tmp_path)
    assert (reopened.table_names, reopened.marks) == (["prices"], {})
    assert to_multiset(reopened.read(PRICES)) == to_multiset([(1, "a", 10)])


def test_commit_from_stale_writer_raises(spark, tmp_path, prices):
    writer = Warehouse(spark, tmp_path)
    stale_writer = Warehouse(spark, tmp_path)
    writer.commit(append={PRICES: prices((1, "a", 10))})
    with pytest.raises(FileExistsError):
        stale_writer.commit(append={PRICES: prices((1, "a", 11))})


def test_schema_mismatch_raises(spark, tmp_path, prices):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.commit(append={NOTES: prices()})
    with pytest.raises(ValueError, match="has the columns"):
        warehouse.commit(append={NOTES: prices().drop("cents")})
