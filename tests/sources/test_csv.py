import pytest

from reelyard.sources.folders import CsvFolder, write_csv
from reelyard.sources.schemas import SCHEMAS
from tests.support.odd_tables import EDGE_CASE_STRINGS
from tests.support.tables import to_multiset, create_df

# Synthetic values that CSV readers often parse incorrectly.
EDGE_CASE_CSV_VALUES = [
    *EDGE_CASE_STRINGS,
    '"',
    '""',
    '"a"',
    "\\",
    '\\"',
    "a\r\nb",
    "a\rb",
    "\n",
    "#x",
    "null",
    "\\N",
    "a;b",
]
EDGE_CASE_CSV_VALUES += ["\t", "a\0b", "x" * 30_000]


@pytest.mark.parametrize("separator", [",", ";"])
def test_round_trip_preserves_text(spark, tmp_path, separator):
    rows = [
        (row_no, text, "", text) for row_no, text in enumerate(EDGE_CASE_CSV_VALUES)
    ]
    write_csv(
        create_df(spark, rows, SCHEMAS["character_rows"]),
        f"{tmp_path}/character_rows.csv",
        separator,
    )
    result = CsvFolder(spark, tmp_path, separator)["character_rows"]
    assert to_multiset(result) == to_multiset(rows)
    assert to_multiset(result.select("actor")) == to_multiset(
        (text,) for text in EDGE_CASE_CSV_VALUES
    )


def test_reads_external_files_with_any_line_ending(spark, tmp_path):
    lines = [
        "row_no,id1,id2",
        '1,,""',
        '2," a, ""b""",c\\ ',
        '3,"x\ny",',
        '4,"a\r\nb","c\r"',
        "",
    ]
    (tmp_path / "friendship_rows.csv").mkdir()
    for index, line_ending in enumerate(["\n", "\r\n", "\r"]):
        (tmp_path / "friendship_rows.csv" / f"part {index}").write_bytes(
            line_ending.join(lines).encode()
        )
    expected = [
        (1, None, ""),
        (2, ' a, "b"', "c\\ "),
        (3, "x\ny", None),
        (4, "a\r\nb", "c\r"),
    ]
    assert to_multiset(CsvFolder(spark, tmp_path)["friendship_rows"]) == to_multiset(
        expected * 3
    )


@pytest.mark.parametrize("line_breaks", [True, False])
def test_malformed_records_are_quarantined(spark, tmp_path, line_breaks):
    # Synthetic records with too few fields, too many fields, or a missing or invalid row_no.
    lines = ["row_no,id1,id2", "1,2,", "2,3", "3,4,5,6", "x,1,1", ",1,1", "6,7,8"]
    (tmp_path / "friendship_rows.csv").write_bytes("\r\n".join(lines).encode())
    tables = CsvFolder(spark, tmp_path, line_breaks=line_breaks)
    assert to_multiset(tables["friendship_rows"]) == to_multiset(
        [(1, "2", None), (6, "7", "8")]
    )
    malformed_lines = {
        row.raw.strip() for row in tables.malformed("friendship_rows").collect()
    }
    assert malformed_lines == {"2,3", "3,4,5,6", "x,1,1", ",1,1"}


def test_file_is_parsed_only_once(spark, tmp_path):
    (tmp_path / "friendship_rows.csv").write_text("row_no,id1,id2\n1,2,3\n")
    tables = CsvFolder(spark, tmp_path).parsed("friendship_rows")
    (tmp_path / "friendship_rows.csv").write_text("no longer readable")
    assert to_multiset(tables["friendship_rows"]) == to_multiset([(1, "2", "3")])


def test_header_mismatch_raises(spark, tmp_path):
    (tmp_path / "friendship_rows.csv").write_text("row_no,id2,id1\n1,2,3\n")
    with pytest.raises(Exception, match="header does not conform"):
        CsvFolder(spark, tmp_path)["friendship_rows"].collect()
