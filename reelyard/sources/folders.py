"""Read input tables from a folder using their declared schemas. A table may be one file or a folder of files."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from threading import Lock
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, struct, to_csv, when

from reelyard.operators.concurrency import run_concurrently
from reelyard.operators.joins import union_all
from reelyard.operators.lineage import store_with_metrics
from reelyard.sources.files import HadoopFolder
from reelyard.sources.schemas import RECORD_COLUMNS, SCHEMAS

# RFC 4180 quoting, with whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default, Spark reads both unquoted and quoted empty fields as null. Setting the null marker to Unicode
# noncharacters, which are reserved for internal use, preserves a quoted "" as an empty string.
NULL_MARKER = "\ufdd0\ufdd1"

HEADER_BYTES = 1024
MAX_CONCURRENT_HEADER_READS = 32


class TableSource(Protocol):
    """Interface for looking up input tables by name. A dict of DataFrames satisfies it."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetFolder:
    """Tables stored as ``<path>/<name>.parquet``."""

    spark: SparkSession
    path: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )


class CsvFolder:
    """The graph's source records stored as ``<path>/<name>.csv``, with a header that must match the schema.

    Each table is parsed once, on first access, and materialized as Parquet on shared storage. Records with the wrong
    number of fields or a missing `row_no` are excluded from the table and available through `malformed`.

    Multiline CSV files are not splittable, so each is parsed by a single task. Deliver a large table as many files,
    or set `line_breaks` to False if no values contain line breaks so that Spark can split each file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        separator: str = ",",
        line_breaks: bool = True,
    ):
        self.spark, self.path = spark, str(path)
        self._options = {
            "sep": separator,
            "multiLine": line_breaks,
            "nullValue": NULL_MARKER,
            **CSV_DIALECT,
        }
        self._parsed: dict[str, tuple[DataFrame, int]] = {}
        self._locks = {name: Lock() for name in RECORD_COLUMNS}

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        folder = HadoopFolder(spark, str(path))
        return any(folder.holds(f"{name}.csv") for name in RECORD_COLUMNS)

    def __getitem__(self, name: str) -> DataFrame:
        return self._parse(name)[0].where("raw IS NULL").drop("raw")

    def malformed(self, name: str) -> DataFrame | None:
        """Return the table's partially parsed malformed records with their `raw` text, or None if there are none."""
        records, malformed_count = self._parse(name)
        return records.where("raw IS NOT NULL") if malformed_count else None

    def parsed(self, *names: str) -> "CsvFolder":
        """Eagerly parse the given tables concurrently and return self."""
        run_concurrently(self.spark, *(partial(self._parse, name) for name in names))
        return self

    def _parse(self, name: str) -> tuple[DataFrame, int]:
        with self._locks[name]:
            if name not in self._parsed:
                records = union_all(
                    self._read(name, *group)
                    for group in self._files_by_record_end(name).items()
                )
                unnumbered_raw = when(
                    col("row_no").isNull(),
                    to_csv(struct("row_no", *RECORD_COLUMNS[name])),
                )
                records = records.withColumn("raw", coalesce("raw", unnumbered_raw))
                records, metrics = store_with_metrics(records, malformed=count("raw"))
                self._parsed[name] = records, metrics["malformed"]
        return self._parsed[name]

    def _read(self, name: str, line_sep: str | None, paths: list[str]) -> DataFrame:
        schema = f"{SCHEMAS[name]}, raw STRING"
        return self.spark.read.csv(
            paths,
            schema,
            lineSep=line_sep,
            enforceSchema=False,
            columnNameOfCorruptRecord="raw",
            **self._options,
        )

    def _files_by_record_end(self, name: str) -> dict[str | None, list[str]]:
        """Group a table's files by the line separator detected in each header.

        Spark preserves line breaks inside values only when `lineSep` is set explicitly.
        """
        path = f"{self.path}/{name}.csv"
        if not self._options["multiLine"]:
            return {None: [path]}
        folder = HadoopFolder(self.spark, self.path)
        files_by_line_sep = defaultdict(list)
        files = list(map(unquote, self.spark.read.text(path).inputFiles()))
        with ThreadPoolExecutor(MAX_CONCURRENT_HEADER_READS) as pool:
            for file, head in zip(
                files, pool.map(partial(folder.read_head, size=HEADER_BYTES), files)
            ):
                files_by_line_sep[_detect_line_separator(head)].append(file)
        return (
            files_by_line_sep
            if len(files_by_line_sep) > 1
            else {next(iter(files_by_line_sep), None): [path]}
        )


@dataclass(frozen=True)
class ParquetStreamSource:
    """Streaming tables backed by Parquet files arriving in ``<path>/<name>/``."""

    spark: SparkSession
    path: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.readStream.schema(SCHEMAS[name]).parquet(
            f"{self.path}/{name}"
        )


def get_delivery_name(spark: SparkSession, path: str) -> str:
    """Build a delivery name from the folder URI and source file fingerprints. It is stable until the files change."""
    folder = HadoopFolder(spark, str(path))
    file_names = (
        f"{table}.{suffix}" for table in RECORD_COLUMNS for suffix in ("parquet", "csv")
    )
    fingerprints = "\n".join(
        folder.stamp(name) for name in file_names if folder.holds(name)
    )
    return f"{folder.uri} {sha256(fingerprints.encode()).hexdigest()[:16]}"


def write_csv(records: DataFrame, path: str, separator: str = ",") -> None:
    """Write records to a new folder in the dialect that `CsvFolder` reads."""
    records.write.csv(path, sep=separator, **CSV_DIALECT)


def _detect_line_separator(head: bytes) -> str:
    header = b"".join(head.splitlines(keepends=True)[:1])
    return header[len(header.rstrip(b"\r\n")) :].decode() or "\n"
