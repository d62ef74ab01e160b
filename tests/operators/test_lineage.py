from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from reelyard.operators.concurrency import run_concurrently
from reelyard.operators.lineage import (
    CHECKPOINT_DIR_KEY,
    STEPS_PER_TABLE,
    AppendOnlyTable,
    materialize_with_metrics,
    get_checkpoint_dir,
    stored,
    compute_and_store,
    temporary_steps,
)


def cluster_session(checkpoint_dir):
    session = mock.Mock(conf={CHECKPOINT_DIR_KEY: checkpoint_dir})
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = cluster_session("hdfs:///scratch/")
    assert get_checkpoint_dir(session) == "hdfs:///scratch"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch/")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(cluster_session(None))


@pytest.mark.parametrize("step", [1, STEPS_PER_TABLE])
def test_metrics_match_materialized_rows(spark, step):
    df, metrics = materialize_with_metrics(
        spark.range(100).selectExpr("uuid() AS token"),
        step,
        last=F.max("token"),
        total=count("*"),
    )
    assert (metrics["last"], metrics["total"]) == (
        df.agg(F.max("token")).first()[0],
        100,
    )


def list_checkpoint_dirs(spark):
    return set(Path(get_checkpoint_dir(spark)).glob("step*"))


def test_compute_and_store_removes_intermediate_checkpoints(spark):
    def compute():
        table = AppendOnlyTable(spark)
        intermediate_df, _ = run_concurrently(
            spark, lambda: stored(spark.range(3)), lambda: table.add(existing_df)
        )
        return intermediate_df.union(table.read())

    existing_df = stored(spark.range(2))
    dirs_before = list_checkpoint_dirs(spark)
    result = compute_and_store(spark, compute)
    assert (
        len(list_checkpoint_dirs(spark) - dirs_before),
        result.count(),
        existing_df.count(),
    ) == (1, 5, 2)


def test_nested_checkpoints_are_removed_on_failure(spark):
    dirs_before = list_checkpoint_dirs(spark)
    with pytest.raises(InterruptedError), temporary_steps(spark):
        stored(compute_and_store(spark, lambda: stored(spark.range(3))))
        raise InterruptedError
    assert list_checkpoint_dirs(spark) == dirs_before


def test_cleanup_preserves_checkpoints_of_other_jobs(spark):
    with temporary_steps(spark), ThreadPoolExecutor(1) as pool:
        other_job_df = pool.submit(stored, spark.range(3)).result()
    assert other_job_df.count() == 3
