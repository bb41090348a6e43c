"""Tests for WARC packages: lossless round trips and compatibility with other tools' output."""

from __future__ import annotations

import gzip
import hashlib
import json
import random
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from starmart.llm.warc_reader import read_index, read_packages, read_records
from starmart.llm.warc_writer import write_packages
from starmart.llm.zip_directory import ArchiveError, list_members
from tests.llm.texts import prose, table

PAGES_SCHEMA = "page_id bigint, url string, html string"


def write_sample_package(
    path: Path, index_name: str, index_compression: int, archive_compression: int
) -> None:
    """Write a package of three non-gzipped records; the last is a revisit with no original."""
    archive, index = b"", b"!meta 0 {}\n"
    for name, record_type in (("a", "resource"), ("b", "resource"), ("c", "revisit")):
        record = (
            f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Target-URI: urn:{name}\r\n"
        )
        record += f"content-length: 3\r\n\r\n{name * 3}\r\n\r\n"
        fields = {
            "url": f"urn:{name}",
            "mime": f"warc/{record_type}",
            "digest": name,
            "filename": "x.warc",
        }
        fields |= {"offset": str(len(archive)), "length": str(len(record))}
        archive += record.encode()
        index += f"{name} 2020 {json.dumps(fields)}\n".encode()
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("archive/x.warc", archive, archive_compression)
        index_bytes = gzip.compress(index) if index_name.endswith(".gz") else index
        package.writestr(f"indexes/{index_name}", index_bytes, index_compression)


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    rng = random.Random(1)
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = prose(rng, 300_000)
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00" + large_html
    pages = [
        ((1, "http://example.org/a b\r\nWARC-Type: x", large_html), "revisit", 3),
        ((3, "http://example.org/ü", large_html), "response", None),
        ((None, None, large_html), "revisit", 3),
        ((4, "u", small_html), "response", None),
        ((5, "u", small_html), "response", None),
        ((6, "", None), "response", None),
        ((-7, "u", ""), "response", None),
        *[((8, "u", warc_like_html), "revisit", 9)] * 2,
        *[((9, "u", warc_like_html), "response", None)] * 2,
        ((10, "u", huge_html), "response", None),
    ]
    pages_df = table(spark, [page for page, *_ in pages], PAGES_SCHEMA).withColumn(
        "digest", F.lit("theirs")
    )
    output_dir = write_packages(pages_df, str(tmp_path / "my crawl"))

    result_df = read_packages(spark, output_dir).select(
        "page_id", "payload", "record_type", "refers_to"
    )
    expected = [(page[0], (page[2] or "").encode(), *rest) for page, *rest in pages]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)
    with pytest.raises(FileExistsError):
        write_packages(pages_df, output_dir)

    for path in (tmp_path / "my crawl").glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert gzip.decompress(
                package.read("archive/data-00000.warc.gz")
            ).startswith(b"WARC/1.1")
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                checksum = hashlib.sha256(package.read(resource["path"])).hexdigest()
                assert resource["hash"] == f"sha256:{checksum}"


def test_index_read_in_splits_is_complete_and_supports_lookups(spark):
    pages = [(n, f"http://example.org/{n}", f"page {n % 5}" * 200) for n in range(40)]
    index_df = read_index(
        spark, write_packages(table(spark, pages, PAGES_SCHEMA)), split_bytes=97
    )
    assert sorted(row.url for row in index_df.collect()) == sorted(
        url for _, url, _ in pages
    )
    (row,) = read_records(index_df, "url = 'http://example.org/2'").collect()
    assert (row.page_id, row.refers_to, row.payload) == (2, 37, b"page 2" * 200)


def test_empty_input_returns_no_records(spark):
    assert (
        read_packages(spark, write_packages(table(spark, [], PAGES_SCHEMA))).collect()
        == []
    )


def test_reads_compressed_indexes_uncompressed_records_and_orphaned_revisits(
    spark, tmp_path
):
    write_sample_package(
        tmp_path / "1.wacz", "i.cdx.gz", zipfile.ZIP_STORED, zipfile.ZIP_STORED
    )
    write_sample_package(
        tmp_path / "2.zip", "i.cdxj", zipfile.ZIP_DEFLATED, zipfile.ZIP_STORED
    )
    actual = [
        (row.url, row.payload) for row in read_packages(spark, str(tmp_path)).collect()
    ]
    assert sorted(actual) == sorted(
        [("urn:a", b"aaa"), ("urn:b", b"bbb"), ("urn:c", None)] * 2
    )


def test_deflated_archive_member_fails_the_job(spark, tmp_path):
    write_sample_package(
        tmp_path / "1.wacz", "i.cdxj", zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED
    )
    with pytest.raises(PythonException, match="x.warc is not a stored member"):
        read_index(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("zip64_from", [10, zipfile.ZIP64_LIMIT])
def test_central_directory_locates_members_with_and_without_zip64(
    tmp_path, monkeypatch, zip64_from
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {
        "first": b"1" * 50,
        "näme": b"PK\x05\x06" * 9,
        "short": b"2",
        "empty": b"",
    }
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as package:
        package.comment = (
            b"a comment with PK\x05\x06 and more than a record's bytes after it"
        )
        for name, content in contents.items():
            package.writestr(name, content)

    data = (tmp_path / "a.zip").read_bytes()
    assert (b"PK\x06\x06" in data) == (zip64_from == 10)
    members = list_members(pa.BufferReader(data))
    assert {m.name: data[m.offset : m.offset + m.length] for m in members} == contents
    # Deliberately corrupted archives: truncated, missing leading bytes, and empty.
    for corrupted in (data[:-30], data[40:], b""):
        with pytest.raises(ArchiveError):
            list(list_members(pa.BufferReader(corrupted)))
