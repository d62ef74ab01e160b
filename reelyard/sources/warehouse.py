"""A directory of Parquet tables with atomic multi-table commits.

A job writes its rows to new directories, ``<table>/commit=<id>``, and then publishes a small manifest that lists the
directories in each table. Readers use the latest manifest, so partial writes from a failed job are never visible.
Files are never overwritten or deleted. Only one job may write to a warehouse at a time.

Writes are incremental. Once a table has many directories, a write also compacts the most recent ones of comparable
size (size-tiered compaction). This keeps the directory count low and rewrites each row a logarithmic number of times.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, desc
from pyspark.sql.types import StructType

from reelyard.operators.concurrency import run_concurrently
from reelyard.operators.joins import lookup
from reelyard.operators.ranking import top_k_per_group
from reelyard.sources.files import HadoopFolder

MANIFESTS = "_manifests"

# At MERGE_FROM commits or more, compact the recent ones with at most MERGE_RATIO times the rows of all newer commits.
MERGE_FROM = 16
MERGE_RATIO = 2


@dataclass(frozen=True)
class Table:
    """A table definition. Inserts and upserts match on `key`, whose columns must not be null."""

    name: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()


TableChanges = Mapping[Table, DataFrame]

# A table's manifest metadata: schema, key and commits. Each commit records its id, its row count and whether it
# supersedes rows from earlier commits.
ManifestEntry = dict[str, Any]


class Warehouse:
    """A snapshot of the tables under a path, as of the latest commit at open time or this instance's last commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._manifests = HadoopFolder(spark, f"{self.path}/{MANIFESTS}")
        self.version = self._newest_version()
        manifest = (
            json.loads(self._manifests.read_text(_manifest_name(self.version)))
            if self.version
            else {}
        )
        self._tables: dict[str, ManifestEntry] = manifest.get("tables", {})
        self.marks: dict[str, Any] = manifest.get("marks", {})

    def __contains__(self, table: Table) -> bool:
        return table.name in self._tables

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def read(self, table: Table | str, keys_of: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows, optionally filtered to the full or partial keys in `keys_of`.

        Looking up the keys of a small batch scans the table but doesn't shuffle it.
        """
        name = table if isinstance(table, str) else table.name
        if name not in self._tables:
            raise LookupError(
                f"{self.path} has no table {name!r}; it has {self.table_names}"
            )
        return self._current(name, self._tables[name]["commits"], keys_of)

    def with_stored(self, table: Table, rows: DataFrame) -> DataFrame:
        """Union `rows` with the same columns of the stored table, if it exists."""
        return (
            rows.unionByName(self.read(table).select(*rows.columns))
            if table in self
            else rows
        )

    def unstored(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not yet in the table."""
        if table not in self:
            return rows
        return rows.join(self.read(table), list(table.key), "left_anti").select(
            *rows.columns
        )

    def start_over(self) -> None:
        """Clear this instance's tables and marks. Other readers still see them until the next commit."""
        self._tables, self.marks = {}, {}

    def commit(
        self,
        *,
        append: TableChanges | None = None,
        insert: TableChanges | None = None,
        upsert: TableChanges | None = None,
        replace: TableChanges | None = None,
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Apply all changes atomically.

        `append` adds rows; `insert` adds only rows with a new key; `upsert` also replaces stored rows with the same
        key; `replace` overwrites a whole table. `marks` are small progress markers saved with the commit, so that a
        rerun can detect completed work.
        """
        commit_id = f"{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        upsert_rows = partial(self._add, supersedes=True)
        operations = (
            (self._add, append),
            (self._insert, insert),
            (upsert_rows, upsert),
            (self._write, replace),
        )
        writes = {
            table: partial(write, table, rows, commit_id)
            for write, changes in operations
            for table, rows in (changes or {}).items()
        }
        entries = run_concurrently(self.spark, *writes.values())
        manifest = {
            "tables": self._tables
            | {table.name: entry for table, entry in zip(writes, entries)},
            "marks": self.marks | dict(marks or {}),
        }
        self._manifests.publish(
            _manifest_name(self.version + 1), json.dumps(manifest).encode()
        )
        self.version, self._tables, self.marks = (
            self.version + 1,
            manifest["tables"],
            manifest["marks"],
        )

    def _current(
        self, name: str, commits: list[dict], keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest row per key in these commits. Only commits from the first upsert onward are sorted."""
        entry = self._tables[name]
        key = entry["key"]
        columns = StructType.fromJson(entry["schema"]).fieldNames()

        def scan_commits(selected_commits: list[dict]) -> DataFrame:
            reader = self.spark.read.schema(
                StructType.fromJson(entry["schema"]).add("commit", "string")
            )
            commit_paths = (
                f"{self.path}/{name}/commit={commit['id']}"
                for commit in selected_commits
            )
            rows = reader.option("basePath", f"{self.path}/{name}").parquet(
                *commit_paths
            )
            if keys_of is None:
                return rows
            join_keys = [column for column in key if column in keys_of.columns]
            return lookup(
                rows, keys_of.select(*join_keys).distinct(), join_keys, "left_semi"
            )

        first_upsert_index = next(
            (i for i, commit in enumerate(commits) if i and commit["supersedes"]), None
        )
        rows = scan_commits(commits[:first_upsert_index]).select(*columns)
        if first_upsert_index:
            changes = scan_commits(commits[first_upsert_index:])
            latest_rows = top_k_per_group(
                changes, key, [desc("commit")], 1, "_age"
            ).select(*columns)
            rows = latest_rows.unionByName(rows.join(changes, key, "left_anti"))
        return rows

    def _write(
        self, table: Table, rows: DataFrame, commit_id: str, supersedes: bool = False
    ) -> ManifestEntry:
        if table.partition_by:
            rows = rows.hint("rebalance", *table.partition_by)
        observation = Observation()
        writer = rows.observe(observation, count("*").alias("rows")).write.partitionBy(
            list(table.partition_by)
        )
        writer.parquet(f"{self.path}/{table.name}/commit={commit_id}")
        new_commit = {
            "id": commit_id,
            "rows": observation.get["rows"],
            "supersedes": supersedes,
        }
        return {
            "schema": rows.schema.jsonValue(),
            "key": list(table.key),
            "commits": [new_commit],
        }

    def _add(
        self, table: Table, rows: DataFrame, commit_id: str, supersedes: bool = False
    ) -> ManifestEntry:
        if table not in self:
            return self._write(table, rows, commit_id)
        entry = self._tables[table.name]
        (new_commit,) = self._write(
            table, _align_to_stored_schema(table, rows, entry), commit_id, supersedes
        )["commits"]
        return (
            entry | {"commits": self._merged(table, [*entry["commits"], new_commit])}
            if new_commit["rows"]
            else entry
        )

    def _insert(self, table: Table, rows: DataFrame, commit_id: str) -> ManifestEntry:
        return self._add(table, self.unstored(table, rows), commit_id)

    def _merged(self, table: Table, commits: list[dict]) -> list[dict]:
        retained, to_compact = commits[:-1], commits[-1:]
        while retained and retained[-1]["rows"] <= MERGE_RATIO * sum(
            commit["rows"] for commit in to_compact
        ):
            to_compact.insert(0, retained.pop())
        if len(commits) < MERGE_FROM or len(to_compact) == 1:
            return commits
        rows = self._current(table.name, to_compact).hint("rebalance")
        supersedes = any(commit["supersedes"] for commit in to_compact)
        return (
            retained
            + self._write(table, rows, f"{to_compact[-1]['id']}-merged", supersedes)[
                "commits"
            ]
        )

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous from 1, so no listing is needed."""
        upper_bound = 1
        while self._manifests.holds(_manifest_name(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda n: not self._manifests.holds(_manifest_name(n)),
        )


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _align_to_stored_schema(
    table: Table, rows: DataFrame, entry: ManifestEntry
) -> DataFrame:
    schema = StructType.fromJson(entry["schema"]).toNullable()
    if set(rows.columns) != set(schema.fieldNames()):
        raise ValueError(
            f"{table.name} has the columns {schema.fieldNames()}, not {rows.columns}"
        )
    return rows.to(schema)
