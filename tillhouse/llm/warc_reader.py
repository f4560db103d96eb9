"""Read WARC records from ZIP packages (WACZ) without extracting them.

Reading has three stages: list the members in the ZIP directories, parse the CDXJ indexes among them,
and fetch the byte ranges that the index entries point to. Ranges are partitioned by file offset, so a
large package is read by many tasks, and filtering the index avoids unnecessary reads.
"""

import gzip
import io
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.storage import open_file
from tillhouse.llm.tables import wrap_in_struct
from tillhouse.llm.tasks import Columns, map_batches, run_slices
from tillhouse.llm.warc_writer import NO_URL, PAGE_ID_HEADER
from tillhouse.llm.zip_directory import DEFLATED, STORED, list_members
from tillhouse.operators.lookup import join_dimension
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.files import escape_glob
from tillhouse.sources.scratch import materialize

_LINES_PER_BATCH = 10_000

# Records at most _GAP_BYTES apart are coalesced into a single read of up to roughly _READ_BYTES.
_GAP_BYTES, _READ_BYTES = 16 << 10, 2 << 20


@contextmanager
def _open_archive(archive: str) -> Iterator[pa.NativeFile]:
    try:
        with open_file(archive) as file:
            yield file
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(f"cannot read {archive}: {error}") from error


def find_archives(
    spark: SparkSession, folder: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """Recursively list package paths in an ``archive`` column, for folders without a manifest."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(escape_glob(folder)).select(F.col("path").alias("archive"))


def read_members(archives: DataFrame) -> DataFrame:
    """Return ``archive``, ``name``, compression ``method``, ``start`` and ``size`` for every archive member."""

    def read_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for archive in (path.as_py() for batch in batches for path in batch["archive"]):
            with _open_archive(archive) as file:
                members = [(archive, *member) for member in list_members(file)]
            if members:
                yield zip(*members, strict=True)

    paths = (
        archives.select("archive")
        .dropna()
        .repartition(get_shuffle_partitions(archives.sparkSession), "archive")
    )
    return map_batches(
        paths.distinct(),
        read_directories,
        "archive string, name string, method int, start long, size long",
    )


def _read_index_lines(file: pa.NativeFile, split: dict) -> Iterator[bytes]:
    """Yield the index lines that start in the byte range ``[first, end)``, or all lines of a compressed index."""
    lookback = min(split["first"], 1)
    offset = split["first"] - lookback
    stream = io.BufferedReader(
        file.get_stream(split["start"] + offset, split["size"] - offset), _READ_BYTES
    )
    if split["method"] == DEFLATED:
        stream = io.BytesIO(zlib.decompress(stream.read(), -zlib.MAX_WBITS))
    elif split["method"] != STORED:
        raise ValueError(
            f"the index {split['name']} has the unknown compression method {split['method']}"
        )
    if split["name"].endswith(".gz"):
        stream = gzip.open(stream)
    if lookback:
        offset += len(stream.readline())
    while (split["end"] is None or offset < split["end"]) and (
        line := stream.readline()
    ):
        offset += len(line)
        yield line


def _read_index_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        with _open_archive(split["archive"]) as file:
            lines = _read_index_lines(file, split)
            while line_batch := list(islice(lines, _LINES_PER_BATCH)):
                yield [split["archive"]] * len(line_batch), line_batch


def _raise_read_error(message: str, *format_columns: str) -> Column:
    return F.raise_error(
        F.format_string(f"cannot read %s: {message}", "archive", *format_columns)
    )


def read_index(archives: DataFrame, split_bytes: int = 32 << 20) -> DataFrame:
    """Return each indexed record's ``archive``, ``url``, ``mime``, ``digest`` and byte range (``start``, ``length``).

    Uncompressed indexes are read in splits of ``split_bytes``. Null and duplicate paths are skipped.
    Fails if an archive has WARC members but no index, or an entry points outside the stored members.
    """
    members = materialize(read_members(archives))
    is_index = F.col("name").rlike(r"\.cdxj?(\.gz)?$")
    is_warc = F.col("name").rlike(r"\.warc(\.gz)?$")
    index_status = members.groupBy("archive").agg(
        (F.bool_or(is_warc) & ~F.bool_or(is_index)).alias("unindexed")
    )
    if unindexed := index_status.filter("unindexed").first():
        raise ValueError(f"cannot read {unindexed.archive}: it has no CDXJ index")

    is_splittable = (F.col("method") == STORED) & ~F.col("name").endswith(".gz")
    max_offset = F.when(is_splittable, F.col("size")).otherwise(0)
    splits = (
        members.filter(is_index)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), max_offset, F.lit(split_bytes)))
        )
        .withColumn("end", F.when(is_splittable, F.col("first") + split_bytes))
        .repartition(
            get_shuffle_partitions(archives.sparkSession), "archive", "name", "first"
        )
    )
    line = F.col("line").cast("string")
    entry_schema = "url string, mime string, digest string, filename string, offset string, length string"
    entries = (
        map_batches(splits, _read_index_parts, "archive string, line binary")
        .filter(line.rlike(r"^[^!\s]"))
        .select(
            "archive",
            F.inline(
                F.array(
                    F.from_json(F.regexp_extract(line, r"(?s) (\{.*)", 1), entry_schema)
                )
            ),
        )
        .withColumns(
            {name: F.col(name).try_cast("long") for name in ("offset", "length")}
        )
    )
    stored_warcs = members.filter(is_warc & (F.col("method") == STORED)).select(
        "archive",
        F.regexp_replace("name", "^archive/", "").alias("filename"),
        "start",
        "size",
    )
    in_bounds = (
        (F.col("offset") >= 0)
        & (F.col("length") > 0)
        & (F.col("offset") + F.col("length") <= F.col("size"))
    )
    start = F.when(in_bounds, F.col("start") + F.col("offset")).otherwise(
        _raise_read_error("no stored member holds %s", "url")
    )
    return entries.join(stored_warcs, ["archive", "filename"], "left").select(
        "archive", "url", "mime", "digest", start.alias("start"), "length"
    )


def _split_record(raw: bytes) -> tuple[list[tuple[str, str]], bytes]:
    """Parse a record into its WARC headers (with lowercase names) and its payload, stripping any HTTP headers."""
    header_block, _, body = (
        gzip.decompress(raw) if raw.startswith(b"\x1f\x8b") else raw
    ).partition(b"\r\n\r\n")
    version, *lines = (
        header_block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError("an index entry does not point at a whole WARC record")
    is_http = headers.get("content-type", "").startswith("application/http")
    return list(headers.items()), (
        body[:length].partition(b"\r\n\r\n")[2] if is_http else body[:length]
    )


def _read_ranges(
    archive: str, starts: np.ndarray, ends: np.ndarray
) -> Iterator[Columns]:
    group_ids = np.cumsum(np.append(False, starts[1:] - ends[:-1] > _GAP_BYTES))
    with _open_archive(archive) as file:
        for group in run_slices(group_ids, starts // _READ_BYTES):
            read_offset = starts[group.start]
            data = file.read_at(ends[group].max() - read_offset, read_offset)
            spans = zip(
                starts[group] - read_offset, ends[group] - read_offset, strict=True
            )
            headers, payloads = zip(
                *(_split_record(data[start:end]) for start, end in spans), strict=True
            )
            yield [archive] * len(headers), starts[group], headers, payloads


def read_records(index: DataFrame, split_bytes: int = 8 << 20) -> DataFrame:
    """Read the ``headers`` and raw ``payload`` of the record for each row of :func:`read_index`.

    Common headers are also extracted as columns: ``record_type``, ``record_id``, ``refers_to_record``,
    ``url`` and ``page_id``. Records in the same ``split_bytes`` range of an archive are read by one task.
    A corrupt record raises an error that names its archive. An empty index returns no rows.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            archives, starts, lengths = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            for group in run_slices(archives):
                yield from _read_ranges(
                    archives[group.start], starts[group], starts[group] + lengths[group]
                )

    ranges = (
        index.select("archive", "start", "length")
        .repartition(
            get_shuffle_partitions(index.sparkSession),
            "archive",
            F.floor(F.col("start") / split_bytes),
        )
        .sortWithinPartitions("archive", "start")
    )
    headers = F.col("headers")
    return map_batches(
        ranges,
        read_partition,
        "archive string, start long, headers map<string,string>, payload binary",
    ).select(
        headers[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
        F.nullif(headers["warc-target-uri"], F.lit(NO_URL)).alias("url"),
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("refers_to_record"),
        "*",
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the response it references, and add that page id as ``refers_to``.

    These are null if the response is missing from ``records``. The input is scanned twice, so materialize it first.
    """
    is_revisit = F.col("record_type") == "revisit"
    revisits = wrap_in_struct(
        records.filter(is_revisit), wanted=F.col("refers_to_record")
    )
    all_responses = records.filter(F.col("record_type") == "response").select(
        F.col("record_id").alias("wanted"),
        F.struct(F.col("page_id").alias("refers_to"), *columns).alias("response"),
    )
    responses = all_responses.join(
        revisits.select("wanted").distinct(), "wanted", "left_semi"
    ).dropDuplicates(["wanted"])
    resolved = F.col("row")
    for name in (*columns, "refers_to"):
        resolved = resolved.withField(name, F.col("response")[name])
    non_revisits = records.filter(~is_revisit.eqNullSafe(True)).withColumn(
        "refers_to", F.lit(None).cast("long")
    )
    return non_revisits.unionByName(
        join_dimension(revisits, responses, "wanted")
        .select(resolved.alias("row"))
        .select("row.*")
    )
