"""Lineage truncation on shared storage, so that losing an executor reruns one task instead of a whole loop."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from reelyard.operators.concurrency import run_concurrently
from reelyard.sources.files import HadoopFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
STEPS_DIR_PROPERTY = "reelyard.steps.dir"
STEPS_PER_TABLE = 4

_folder_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data, which must be accessible to every executor.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise ValueError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="reelyard-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables stored inside the block. Results must be written out before then.

    Applies only to the calling thread and actions it starts via `run_concurrently`, not to other jobs in the session.
    """
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(STEPS_DIR_PROPERTY)
    with HadoopFolder(spark, get_checkpoint_dir(spark)).temporary("steps") as steps_dir:
        sc.setLocalProperty(STEPS_DIR_PROPERTY, steps_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(STEPS_DIR_PROPERTY, previous_dir)


def compute_and_store(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Store the result of `compute` as a table and delete its intermediate tables."""
    path = _new_step_path(spark)
    with temporary_steps(spark):
        return _write_and_reload(compute(), path)


def stored(rows: DataFrame) -> DataFrame:
    """Write the rows to a new shared Parquet table and read it back. It is compact and supports column pruning."""
    return _write_and_reload(rows, _new_step_path(rows.sparkSession))


def materialize(rows: DataFrame, step: int = 0) -> DataFrame:
    """Eagerly compute the rows and return them with their lineage truncated.

    Loops should pass their iteration number as `step`. A checkpoint inherits its plan's size estimate, which grows
    with repeated self-joins until query planning stalls. Every few steps the rows are therefore written to a table
    and read back, resetting the estimate to the actual size.
    """
    if step and step % STEPS_PER_TABLE == 0:
        return stored(rows)
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def materialize_with_metrics(
    rows: DataFrame, step: int = 0, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and compute the named aggregates over them in the same pass."""
    return _observe_metrics(rows, partial(materialize, step=step), aggregates)


def store_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Store the rows as a table and compute the named aggregates over them in the same pass."""
    return _observe_metrics(rows, stored, aggregates)


def materialize_with_count(rows: DataFrame, step: int = 0) -> tuple[DataFrame, int]:
    """Materialize the rows and count them in the same pass."""
    rows, metrics = materialize_with_metrics(rows, step, rows_seen=F.count("*"))
    return rows, metrics["rows_seen"]


class AppendOnlyTable:
    """A shared table that accumulates rows across iterations. Each row is written once, and a full read is one scan."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = _new_step_path(spark)
        self._steps, self._schema = count(), None
        self.row_count = 0

    def add(self, rows: DataFrame, returning: str = "true") -> tuple[DataFrame, int]:
        """Append the rows and return those matching `returning`, with lineage truncated, along with their count."""
        write = partial(_write_and_reload, path=f"{self._path}/{next(self._steps)}")
        rows, metrics = _observe_metrics(
            rows, write, {"rows": F.count("*"), "returned": count_if(expr(returning))}
        )
        self._schema = rows.schema
        self.row_count += metrics["rows"]
        return rows.where(returning), metrics["returned"]

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        return self._spark.read.schema(self._schema).parquet(
            self._path, recursiveFileLookup=True
        )


def _new_step_path(spark: SparkSession) -> str:
    parent_dir = spark.sparkContext.getLocalProperty(
        STEPS_DIR_PROPERTY
    ) or get_checkpoint_dir(spark)
    return f"{parent_dir}/step-{uuid.uuid4().hex}"


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _observe_metrics(
    rows: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame],
    aggregates: dict[str, Column],
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    observed = rows.observe(
        observation, *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return materialize_fn(observed), observation.get
