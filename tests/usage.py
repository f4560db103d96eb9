"""Capture task metrics for the Spark jobs in a ``with`` block, using a dedicated event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import mkdtemp

from pyspark.sql import SparkSession


@dataclass
class TaskMetrics:
    """Result size and shuffle write totals across all tasks, plus the highest per-task peak execution memory."""

    collected_bytes: int = 0
    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    task_memory: int = 0


@contextmanager
def _capture_event_log(spark: SparkSession, folder: Path) -> Iterator[None]:
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()


@contextmanager
def capture_task_metrics(spark: SparkSession, tmp_path: Path) -> Iterator[TaskMetrics]:
    """Yield a ``TaskMetrics`` instance that is populated when the block exits."""
    metrics = TaskMetrics()
    log_dir = Path(mkdtemp(dir=tmp_path))
    with _capture_event_log(spark, log_dir):
        yield metrics
    with open(log_dir / "events", encoding="utf-8") as log_file:
        tasks = [
            event["Task Metrics"]
            for event in map(json.loads, log_file)
            if "Task Metrics" in event
        ]
    metrics.collected_bytes = sum(task["Result Size"] for task in tasks)
    metrics.shuffled_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    metrics.shuffled_rows = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    metrics.task_memory = max(task["Peak Execution Memory"] for task in tasks)
