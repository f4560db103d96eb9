"""Direct file I/O from Spark tasks on any filesystem Arrow supports: mounted disks, HDFS, S3 or GCS."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import escape_glob


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, location = _resolve_filesystem(path)
    return file_system.open_input_file(location)


def unique_path(directory: str, prefix: str) -> str:
    """Return a path that is unique across tasks and task attempts."""
    return f"{directory.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def open_atomic_writer(path: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a temporary file that is renamed to ``path`` on success."""
    file_system, location = _resolve_filesystem(path)
    file_system.create_dir(posixpath.dirname(location))
    with file_system.open_output_stream(
        f"{location}.partial", compression=None
    ) as stream:
        yield stream
    file_system.move(f"{location}.partial", location)


def commit_manifest(files: DataFrame, directory: str) -> DataFrame:
    """Run the tasks that write the files, and save the file list as the ``manifest`` table in ``directory``.

    Spark commits only one attempt per task, so orphan files from failed attempts are not listed.
    Fails if the directory already has a manifest.
    """
    files.write.parquet(f"{directory}/manifest")
    return read_manifest(files.sparkSession, directory)


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{directory}/manifest"))
