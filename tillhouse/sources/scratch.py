"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import ManagedFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared directory that is deleted when the Spark application exits."""
    scratch_dir = ManagedFolder(spark, get_checkpoint_dir(spark), prefix)
    scratch_dir.remove_at_exit()
    return scratch_dir.path


def _write_and_read_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage as Parquet and read it back, so it is computed only once.

    The result survives executor loss, supports column pruning, and has a known size, so Spark
    can decide whether to broadcast it.
    """
    return _write_and_read_parquet(rows, create_scratch_dir(rows.sparkSession, "step"))


@contextmanager
def materialize_temporarily(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up after the ``with`` block so streaming jobs do not accumulate files."""
    scratch_dir = ManagedFolder(
        rows.sparkSession, get_checkpoint_dir(rows.sparkSession), "batch"
    )
    try:
        yield _write_and_read_parquet(rows, scratch_dir.path)
    finally:
        scratch_dir.remove()


class IterationCheckpointer:
    """Checkpoints loop state after each iteration and deletes the previous checkpoint."""

    def __init__(self) -> None:
        self._previous: ManagedFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        scratch_dir = ManagedFolder(
            rows.sparkSession, get_checkpoint_dir(rows.sparkSession), "pass"
        )
        scratch_dir.remove_at_exit()
        checkpointed = _write_and_read_parquet(rows, scratch_dir.path)
        if self._previous:
            self._previous.remove()
        self._previous = scratch_dir
        return checkpointed
