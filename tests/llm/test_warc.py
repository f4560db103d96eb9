"""Test ZIP directory parsing against the standard library, and WARC package round trips. All pages are synthetic."""

import gzip
import hashlib
import io
import json
import zipfile
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import with_conflicting_columns
from tillhouse.llm.warc_reader import (
    find_archives,
    read_index,
    read_records,
    resolve_revisits,
)
from tillhouse.llm.warc_writer import write_archives
from tillhouse.llm.zip_directory import list_members

CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9)
COLUMNS = "page_id long, url string, html string"
LARGE, ALMOST = "é" * 500, "a" * 999
RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nPK\x05\x06\x00"


def build_zip(
    members: dict[str, bytes], comment: bytes = b"", deflated: tuple[str, ...] = ()
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, data in members.items():
            archive.writestr(
                name,
                data,
                zipfile.ZIP_DEFLATED if name in deflated else zipfile.ZIP_STORED,
            )
    return buffer.getvalue()


def make_third_party_members() -> tuple[bytes, bytes]:
    """Return an uncompressed WARC file with three resource records and its index in a third-party writer's format."""
    warc, index = b"", b'!meta 0 {"format": "cdxj"}\n'
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nNote: a\r\n b\r\nCONTENT-LENGTH: 6\r\n\r\n"
    )
    for i in range(3):
        record = header + b"body %d\r\n\r\n" % i
        entry = {
            "url": f"u{i}",
            "filename": "a.warc",
            "offset": str(len(warc)),
            "length": str(len(record)),
        }
        warc = warc + record
        index = index + f"key 2024 {json.dumps(entry)}\n".encode()
    return warc, index


@pytest.mark.parametrize("zip64", [False, True])
def test_list_members_supports_zip_and_zip64(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
    members = {
        "empty": b"",
        "büro/large": b"x" * 500,
        "small": b"PK\x01\x02",
        "last": bytes(range(256)),
    }
    content = build_zip(members, comment=b"a decoy PK\x05\x06" + b"\x01" * 30)
    assert (b"PK\x06\x06" in content) == zip64
    assert {
        info.name: content[info.start :][: info.size]
        for info in list_members(pa.BufferReader(content))
    } == members


def test_list_members_accepts_empty_zip_and_rejects_truncated_zip():
    assert list(list_members(pa.BufferReader(build_zip({})))) == []
    # These archives are intentionally truncated.
    for content in (b"", build_zip({"a": b"abc"})[:-3], build_zip({"a": b"abc"})[5:]):
        with pytest.raises(ValueError, match="ZIP"):
            list(list_members(pa.BufferReader(content)))


@pytest.mark.usefixtures("as_if_large")
def test_round_trip_preserves_page_payloads(spark, tmp_path):
    cases = [
        (1, "http://www.example.org/a?b", LARGE, "revisit", 9),
        (9, "http://example.org/", LARGE, "response", None),
        (9, "http://example.org/", LARGE, "response", None),
        (None, None, LARGE, "revisit", 9),
        (2, "http://example.org/é", ALMOST, "response", None),
        (3, "", ALMOST, "response", None),
        (4, None, None, "response", None),
        (5, "x", "", "response", None),
        (6, "x", RECORD_LIKE_PAYLOAD, "response", None),
        (7, "x", "long page " * 400_000, "response", None),
        *[(-n, f"http://example.org/{n}", LARGE, "revisit", 9) for n in range(60)],
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame([case[:3] for case in cases], COLUMNS)
    )
    archives = write_archives(pages, str(tmp_path), CAPTURED_AT, package_bytes=2000)
    records = resolve_revisits(
        read_records(read_index(archives, split_bytes=97), split_bytes=700)
    )
    actual = records.select(
        "page_id", "url", F.col("payload").cast("string"), "record_type", "refers_to"
    )
    assert collect_sorted(actual) == sort_rows(
        (page_id, url, html or "", *rest) for page_id, url, html, *rest in cases
    )


def test_package_is_valid_zip_with_valid_warc_records(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, "http://www.Example.org/a b\r\nWARC-Type: x", "<p>é")], COLUMNS
    )
    with zipfile.ZipFile(
        write_archives(pages, str(tmp_path), CAPTURED_AT).first().archive
    ) as package:
        assert package.testzip() is None
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
            )
        assert package.read("indexes/index.cdxj").startswith(
            b"org,example)/a%20b%0d%0awarc-type:%20x 20240506070809 {"
        )
        header, block = gzip.decompress(package.read("archive/data.warc.gz")).split(
            b"\r\n\r\n", 1
        )
    assert (
        b"\r\nWARC-Target-URI: http://www.Example.org/a%20b%0D%0AWARC-Type:%20x\r\n"
        in header
    )
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4)) and block.endswith(
        "<p>é\r\n\r\n".encode()
    )


def test_reads_third_party_packages_through_filtered_index(spark, tmp_path):
    warc, index = make_third_party_members()
    (tmp_path / "a.wacz").write_bytes(
        build_zip({"archive/a.warc": warc, "indexes/i.cdx.gz": gzip.compress(index)})
    )
    (tmp_path / "b.zip").write_bytes(
        build_zip({"i.cdxj": index, "archive/a.warc": warc}, deflated=("i.cdxj",))
    )
    archives = find_archives(spark, str(tmp_path))
    input_archives = archives.union(archives).union(
        spark.createDataFrame([(None,)], "archive string")
    )
    records = read_records(read_index(input_archives).filter("url != 'u1'"))
    actual = records.select(
        F.col("payload").cast("string"), "record_type", "headers.note"
    )
    assert collect_sorted(actual) == [
        (f"body {i}", "resource", "a b") for i in (0, 0, 2, 2)
    ]


@pytest.mark.parametrize(
    "problem", ["no CDXJ index", "no stored member", "whole WARC record"]
)
def test_unreadable_package_raises_instead_of_dropping_records(
    spark, tmp_path, problem
):
    warc, index = make_third_party_members()
    # These packages are intentionally invalid.
    invalid_packages = {
        "no CDXJ index": build_zip({"archive/a.warc": warc}),
        "no stored member": build_zip(
            {"archive/a.warc": warc, "i.cdxj": index}, deflated=("archive/a.warc",)
        ),
        "whole WARC record": build_zip(
            {"archive/a.warc": b"???" + warc, "i.cdxj": index}
        ),
    }
    (tmp_path / "a.wacz").write_bytes(invalid_packages[problem])
    with pytest.raises((ValueError, PySparkException), match=f"a.wacz: .*{problem}"):
        read_records(read_index(find_archives(spark, str(tmp_path)))).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    archives = write_archives(
        spark.createDataFrame([], COLUMNS), str(tmp_path), CAPTURED_AT
    )
    assert resolve_revisits(read_records(read_index(archives))).collect() == []
