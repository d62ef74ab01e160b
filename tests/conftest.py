"""Shared pytest fixtures for the Spark session and input directories."""

import os
from pathlib import Path

import pytest

from reelyard.session import build_session
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import CLUSTER_LIKE_CONF, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "reelyard tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "6g",
            # Tests run many query plans on few rows, so the optimising JIT compiler would cost more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_on_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables, which are large enough for model evaluation."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_rows():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def odd_dir(spark, odd_rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
