"""Spark session setup, size estimation, and helpers for sharing a session between jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # These speed up plan construction and avoid recompiling the same generated code for every batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

MAX_CONCURRENT_JOBS = 8

_SMALL_TASK_BYTES = "16m"
_SMALL_TASK_ROWS = 200_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Results do not depend on them."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate. It is based on file sizes and does not trigger a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark would broadcast the rows, by ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


@contextmanager
def override_sql_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings within a ``with`` block and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def scale_shuffle_partitions(rows: DataFrame) -> Iterator[int]:
    """Scale the partition count with the row count within a ``with`` block, to keep tasks small.

    Spark sizes tasks by compressed bytes, but narrow rows take many times that space in a hash table.
    Data that fans out after a shuffle should be repartitioned to the yielded partition count.
    """
    spark = rows.sparkSession
    min_partitions = rows.count() // _SMALL_TASK_ROWS + 1
    settings = {
        "spark.sql.files.maxPartitionBytes": _SMALL_TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SMALL_TASK_BYTES,
        "spark.sql.shuffle.partitions": str(
            max(min_partitions, get_shuffle_partitions(spark))
        ),
    }
    with override_sql_conf(spark, settings):
        yield max(min_partitions, spark.sparkContext.defaultParallelism)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Map each item to its ``action`` result. Actions run concurrently so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
