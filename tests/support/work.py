"""Collect Spark task metrics for a block of code from an event log scoped to that block."""

import json
from contextlib import contextmanager
from dataclasses import dataclass


@dataclass
class WorkMetrics:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    most_rows_in_a_task: int = 0
    collected_bytes: int = 0


@contextmanager
def work_done(spark, folder):
    """Yield a `WorkMetrics` instance that is populated when the block exits."""
    log_dir = folder / "events"
    metrics = WorkMetrics()
    log_dir.mkdir()
    jvm = spark.sparkContext._jvm
    context = spark.sparkContext._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "work").open() as events:
        task_metrics = [
            json.loads(line).get("Task Metrics")
            for line in events
            if '"SparkListenerTaskEnd"' in line
        ]
    for task in filter(None, task_metrics):
        metrics.shuffled_rows += task["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        metrics.shuffled_bytes += task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        metrics.most_rows_in_a_task = max(
            metrics.most_rows_in_a_task,
            task["Shuffle Read Metrics"]["Total Records Read"],
        )
        metrics.collected_bytes += task["Result Size"]
