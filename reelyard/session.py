"""Spark session setup and default configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    FORCE_SKEW_JOIN_KEY: "true",
    # Iterative and streaming jobs checkpoint at every step; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams never drop late rows, so their state never expires and should be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs plan the same steps repeatedly, so cache the generated code and minimize explain overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    # Each job has a dedicated cluster session, so its streams can share class loaders and thus compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "reelyard",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with `DEFAULT_SPARK_CONF`, overridden by any entries in `settings`."""
    builder = SparkSession.builder.appName(name).config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force AQE skew join optimization, even if it adds a shuffle, unless the session already sets the option."""
    if spark.conf.get(FORCE_SKEW_JOIN_KEY, None) is None:
        spark.conf.set(FORCE_SKEW_JOIN_KEY, "true")
