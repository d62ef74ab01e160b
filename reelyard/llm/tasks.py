"""Helpers for running NumPy code inside Spark tasks on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import chain
from threading import Lock
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelyard.operators.joins import repartition_for_fanout
from reelyard.operators.lineage import new_checkpoint_path
from reelyard.sources.files import HadoopFolder

MAX_BATCH_BYTES = 4 << 20
MAX_BATCH_ROWS = 2048
# Spark's default batches are ten times larger, and are held once in the JVM and twice in the Python worker.
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 7 << 20

Columns = Sequence[Any]
Batch = TypeVar("Batch", pa.RecordBatch, pa.Array)

_ship_library_lock = Lock()


def map_tasks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply `func` to each task's batch iterator. It must yield batches as sequences of columns matching `ddl`."""
    _prepare_session(df.sparkSession)
    schema = _schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(chain.from_iterable(map(_split_batch, batches))):
            yield _to_record_batch(columns, schema)
        _release_memory()

    return df.mapInArrow(run, ddl)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Apply `func` to each batch to produce columns matching `ddl`."""
    return map_tasks(df, lambda batches: map(func, batches), ddl)


def map_column(
    column: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `func` to one column as a batched Arrow UDF. The rest of the row stays in the JVM."""
    _prepare_session(SparkSession.active())

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays(
                [func(sub_batch) for sub_batch in _split_batch(batch)]
            )
        _release_memory()

    return arrow_udf(run, result_type)(column)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], ddl: str
) -> DataFrame:
    """Apply `func` to each group to produce columns matching `ddl`. The caller must bound the group size."""
    _prepare_session(df.sparkSession)
    schema = _schema(ddl)

    def run(group: pa.Table) -> pa.Table:
        return _to_arrow_table(func(group), schema)

    return repartition_for_fanout(df, key).groupBy(key).applyInArrow(run, ddl)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    ddl: str,
) -> DataFrame:
    """Cogroup by `keys` and apply `func` to each pair of groups to produce columns matching `ddl`.

    Keys missing from either side are skipped. The caller must bound the group size.
    """
    _prepare_session(left.sparkSession)
    schema = _schema(ddl)

    def run(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return _to_arrow_table(
            (
                func(left_group, right_group)
                if left_group.num_rows and right_group.num_rows
                else []
            ),
            schema,
        )

    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    left_grouped, right_grouped = (
        repartition_for_fanout(df, *keys).toDF(*df.columns).groupBy(*keys)
        for df in (left, right)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(run, ddl)


def rows_to_columns(rows: Iterable[tuple]) -> Columns:
    """Transpose rows into columns."""
    return list(zip(*rows))


def create_broadcast_table(
    spark: SparkSession, rows: Iterable[tuple], ddl: str
) -> DataFrame:
    """Create a DataFrame with a broadcast hint from in-memory rows."""
    batch = _to_record_batch(rows_to_columns(rows), _schema(ddl))
    return broadcast(spark.createDataFrame(pa.Table.from_batches([batch])))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def list_array_to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert an Arrow list array to a matrix, zero-padding short rows. The array must not contain nulls."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    matrix = np.zeros((len(lists), width), dtype)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return matrix


def _split_batch(batch: Batch) -> Iterator[Batch]:
    if len(batch) > MAX_BATCH_ROWS or (
        len(batch) > 1 and batch.nbytes > MAX_BATCH_BYTES
    ):
        yield from _split_batch(batch[: len(batch) // 2])
        yield from _split_batch(batch[len(batch) // 2 :])
    else:
        yield batch


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        for column in columns
    ]
    return pa.record_batch(arrays or [[] for _ in schema], schema=schema)


def _to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    _release_memory()
    return pa.Table.from_batches([_to_record_batch(columns, schema)])


def _release_memory() -> None:
    """Release unused memory. Workers are reused across tasks, and Arrow and NumPy would retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _prepare_session(spark: SparkSession) -> None:
    with _ship_library_lock:
        _ship_library(spark.sparkContext)
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)


@cache
def _ship_library(context: SparkContext) -> None:
    """Ship this library to the executors as a zip file, so they can import it even if it is not installed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _sources(files("reelyard"), "reelyard"):
            archive.writestr(name, source.read_bytes())
    spark = SparkSession.active()
    folder = HadoopFolder(spark, new_checkpoint_path(spark, "code"))
    folder.publish("reelyard-tasks.zip", buffer.getvalue())
    context.addPyFile(f"{folder.uri}/reelyard-tasks.zip")


def _sources(package: Traversable, path: str) -> Iterator[tuple[str, Traversable]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry
