"""Write pages as WARC 1.1 records in ZIP packages that follow the WACZ layout.

A package contains ``archive/data.warc.gz`` (one gzip member per record), the index
``indexes/index.cdxj`` and ``datapackage.json``. They are stored without ZIP compression, so any
record can be fetched with a byte-range read.
"""

import gzip
import hashlib
import json
import zipfile
from collections.abc import Iterator
from datetime import datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.storage import commit_manifest, open_atomic_writer, unique_path
from tillhouse.llm.tasks import Columns, map_batches, text_batches
from tillhouse.operators.lookup import join_dimension
from tillhouse.sources.scratch import materialize

PAGE_ID_HEADER = "WARC-Page-ID"
NO_URL = "urn:x-page:no-url"

_WARC_NAME = "data.warc.gz"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 4 << 20


def _record_id(page_id_col: str) -> Column:
    """Derive a deterministic UUID from the page id and payload digest, so a revisit can reference its response."""
    hex_digest = F.md5(F.concat_ws(":", page_id_col, "digest"))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(url: Column) -> Column:
    """Percent-encode spaces and control characters so that the URL is safe to use in a header."""
    unsafe = r"[\x00-\x20\x7F]"
    parts = F.transform(
        F.split(url, f"(?={unsafe})|(?<={unsafe})"),
        lambda part: F.when(
            part.rlike(unsafe), F.format_string("%%%02X", F.ascii(part))
        ).otherwise(part),
    )
    return F.coalesce(F.array_join(parts, ""), F.lit(NO_URL))


def _surt_key(uri_col: str) -> Column:
    """Convert a URL to the SURT form used as the index sort key, e.g. ``org,example)/path``."""
    host, path_and_query = (
        F.regexp_extract(
            F.lower(uri_col), r"^\w+://(?:www\.)?([^/?#]*)/?([^#]*)", group
        )
        for group in (1, 2)
    )
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")/"), path_and_query
    )


def _build_header_block(first_line: str, headers: dict[str, Column | str]) -> Column:
    """Serialize a header block to bytes, omitting null headers."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in headers.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast("binary")


def _build_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int
) -> DataFrame:
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        "page_id",
        _target_uri(F.col("url")).alias("uri"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    responses = materialize(
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("captures"))
        .filter(F.col("captures") > 1)
    )
    is_revisit = F.col("response_id").isNotNull() & ~F.col("response_id").eqNullSafe(
        F.col("page_id")
    )
    http_headers = _build_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.length("payload"),
        },
    )
    warc_headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("response_id")),
        PAGE_ID_HEADER: F.col("page_id").cast("string"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length("block"),
    }
    return (
        join_dimension(captures, responses, "digest")
        .withColumn(
            "block",
            F.when(is_revisit, http_headers).otherwise(
                F.concat(http_headers, "payload")
            ),
        )
        .select(
            F.concat(_surt_key("uri"), F.lit(f" {captured_at:%Y%m%d%H%M%S}")).alias(
                "key"
            ),
            F.col("uri").alias("url"),
            F.when(is_revisit, "warc/revisit").otherwise("text/html").alias("mime"),
            warc_headers["WARC-Payload-Digest"].alias("digest"),
            F.concat(
                _build_header_block("WARC/1.1", warc_headers),
                "block",
                F.lit(b"\r\n\r\n"),
            ).alias("record"),
        )
    )


def _write_package(path: str, records: Iterator[dict], package_bytes: int) -> int:
    """Write records until ``package_bytes`` is reached or the iterator is exhausted, and return the record count."""
    index_lines, offset, checksum = [], 0, hashlib.sha256()
    with open_atomic_writer(path) as file, zipfile.ZipFile(file, "w") as package:
        with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
            for entry in records:
                key, compressed = entry.pop("key"), gzip.compress(
                    entry.pop("record"), compresslevel=3, mtime=0
                )
                warc.write(compressed)
                checksum.update(compressed)
                entry |= {
                    "status": 200,
                    "filename": _WARC_NAME,
                    "offset": offset,
                    "length": len(compressed),
                }
                index_lines.append(f"{key} {json.dumps(entry)}\n".encode())
                offset += len(compressed)
                if offset >= package_bytes:
                    break
        index = b"".join(sorted(index_lines))
        package.writestr("indexes/index.cdxj", index)
        resources = [
            {
                "name": name,
                "path": f"{folder}/{name}",
                "bytes": size,
                "hash": f"sha256:{digest.hexdigest()}",
            }
            for folder, name, size, digest in (
                ("archive", _WARC_NAME, offset, checksum),
                ("indexes", "index.cdxj", len(index), hashlib.sha256(index)),
            )
        ]
        metadata = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(metadata))
    return len(index_lines)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    package_bytes: int = 128 << 20,
) -> DataFrame:
    """Write one record per row, dated ``captured_at`` (UTC), and return the manifest: ``archive`` and ``records``.

    The payload is ``html`` encoded as UTF-8, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` is written as a response and the
    rest as revisits. Rows tied for that id are all written as responses with the same record id.
    A null id sorts lowest and gets no page id header; a null URL becomes ``NO_URL``. Other columns
    are ignored, and empty input produces no archives.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records = (
            record
            for batch in text_batches(batches, "record", _BATCH_BYTES)
            for record in batch.to_pylist()
        )
        for first_record in records:
            path = f"{unique_path(output_dir, 'pages')}.wacz"
            yield [path], [
                _write_package(path, chain([first_record], records), package_bytes)
            ]

    records = _build_records(pages, captured_at, min_revisit_bytes)
    return commit_manifest(
        map_batches(records, write_partition, "archive string, records long"),
        output_dir,
    )
