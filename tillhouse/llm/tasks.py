"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.files import write_new_file
from tillhouse.sources.scratch import create_scratch_dir

# One batch of output columns yielded by a task function, in output schema order.
Columns = Sequence[pa.Array | np.ndarray | Sequence]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_ship_lock = Lock()
_shipped_app_ids: set[str] = set()


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    app_id = spark.sparkContext.applicationId
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        if app_id in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{create_scratch_dir(spark, 'library')}/{package_dir.name}-tasks.zip"
        write_new_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_app_ids.add(app_id)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library and set an Arrow batch size limit, unless the session already has one.

    Spark's default allows 10,000 full texts per batch, with several copies held off-heap on the executor.
    The setting is read at execution time, after the operator has returned, so it is not restored.
    """
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, converting the columns it yields to record batches matching ``schema``."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
        # The worker is reused across tasks, and its allocators would otherwise retain their peak memory.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, schema)


def map_column(
    column: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to a column as a vectorized Arrow UDF."""
    _prepare_session(SparkSession.active())

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    return F.arrow_udf(apply, result_type)(column)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, list[slice]], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passing the row slice of each group.

    Unlike ``applyInArrow``, this has negligible per-group overhead. Keys must be non-null integers, and
    the caller must ensure that every group fits in memory.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for input_batch in batches:
            batch = pa.concat_batches([*pending, input_batch])
            *groups, last_group = run_slices(*(batch[key].to_numpy() for key in keys))
            pending = [batch[last_group]]
            if groups:
                yield from func(batch[: last_group.start], groups)
        for batch in pending:
            yield from func(batch, [slice(0, len(batch))])

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_groups,
        schema,
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of consecutive equal rows."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return starts


def run_slices(*columns: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal rows."""
    offsets = [*np.flatnonzero(run_starts(*columns)).tolist(), len(columns[0])]
    return [slice(start, end) for start, end in pairwise(offsets)]


def text_slices(texts: pa.Array, target_bytes: int) -> list[slice]:
    """Return slices of whole texts totalling about ``target_bytes`` each, to bound the size of derived arrays."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return run_slices(np.cumsum(lengths, dtype=np.int64) // target_bytes)


def text_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` of text."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch[column], target_bytes)
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    values = (
        np.concatenate(arrays).astype(dtype, copy=False)
        if len(arrays)
        else np.empty(0, dtype)
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(array) for array in arrays]).astype(np.int32), values
    )


def to_numpy_views(column: pa.ListArray) -> list[np.ndarray]:
    """Return each list in the column as a zero-copy NumPy view."""
    values = column.values.to_numpy()
    return [values[start:end] for start, end in pairwise(column.offsets.to_pylist())]
