"""Hadoop FileSystem helpers that work on any storage Spark can access."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape wildcard characters in ``path``, since Spark readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the full paths of files and directories under ``base_dir`` that match a glob pattern."""
    file_system, glob = _resolve_hadoop_path(
        spark, f"{escape_glob(base_dir)}/{pattern}"
    )
    return [
        status.getPath().toString() for status in file_system.globStatus(glob) or []
    ]


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


class ManagedFolder:
    """A uniquely named directory created by this run. Only directories created this way are ever deleted."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        self.spark = spark
        self.path = f"{parent_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        file_system, hadoop_path = _resolve_hadoop_path(spark, self.path)
        file_system.mkdirs(hadoop_path)

    def remove(self, subdir: str = "") -> None:
        """Recursively delete the directory, or only ``subdir`` if given."""
        file_system, hadoop_path = _resolve_hadoop_path(
            self.spark, f"{self.path}/{subdir}"
        )
        file_system.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the Spark application exits."""
        file_system, hadoop_path = _resolve_hadoop_path(self.spark, self.path)
        file_system.deleteOnExit(hadoop_path)
