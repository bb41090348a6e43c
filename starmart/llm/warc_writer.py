"""Write web pages as ZIP packages of WARC archives and indexes, in the WACZ layout."""

from __future__ import annotations

import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import text_of, aggregate_by_salt, with_salt
from starmart.llm.storage import locate
from starmart.llm.tasks import Columns, map_batches, slice_batches
from starmart.llm.warc_records import Capture, format_index_line, format_record
from starmart.sources import files
from starmart.sources.scratch import resolve_output_dir

# Each archive's index is sorted in memory, so roll over to a new archive after this many records.
_MAX_RECORDS_PER_ARCHIVE = 100_000


def write_packages(
    pages: DataFrame,
    output_dir: str | None = None,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    gzip_level: int = 3,
) -> str:
    """Write one record per row of ``page_id``, ``url`` and ``html``; return the output directory.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the highest ID is written as a response
    and the rest as revisits of it. Null IDs sort lowest, and rows tied for the highest ID are all
    responses. A missing URL is written as ``about:blank``. Other columns are ignored, and empty
    input produces a directory with no packages.

    Each task writes one package to a temporary path and then renames it, so failed or retried
    tasks leave no partial or duplicate packages. Raises FileExistsError if ``output_dir`` exists.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, resolve_output_dir(spark, output_dir))
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = text_of("html").cast("binary")
    payloads_df = pages.select(
        F.struct(F.col("page_id").cast("bigint").alias("page_id"), "url").alias("page"),
        F.sha1(payload).alias("digest"),
        payload.alias("payload"),
    )
    payloads_df = with_salt(payloads_df, "page")
    large_payloads_df = payloads_df.filter(F.length("payload") >= min_revisit_bytes)
    aggregations = {"original": (F.max, F.col("page")), "copies": (F.sum, F.lit(1))}
    duplicates_df = aggregate_by_salt(
        large_payloads_df, ["digest"], aggregations
    ).filter("copies > 1")
    original = F.expr("if(original.page_id <=> page.page_id, NULL, original)")
    records_df = payloads_df.join(duplicates_df, ["digest", "salt"], "left").select(
        "page", "digest", "payload", original.alias("original")
    )

    packages_df = map_batches(
        records_df, _write_package, "package string", folder, date, gzip_level
    )
    packages_df.write.format("noop").mode("append").save()
    files.create_file(spark, f"{folder}/_SUCCESS", b"")
    return folder


def _write_package(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, gzip_level: int
) -> Iterator[Columns]:
    rows = (
        row for batch in slice_batches(batches, "payload") for row in batch.to_pylist()
    )
    if (first_row := next(rows, None)) is None:
        return
    file_system, base_path = locate(folder)
    file_system.create_dir(base_path)
    name = f"part-{TaskContext.get().partitionId():06}.wacz"
    temp_path = f"{base_path}/_{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream, zipfile.ZipFile(
        stream, "w"
    ) as package:
        _write_package_members(package, chain([first_row], rows), date, gzip_level)
    file_system.move(temp_path, f"{base_path}/{name}")
    yield {"package": [name]}


def _write_package_members(
    package: zipfile.ZipFile, rows: Iterator[dict], date: str, gzip_level: int
) -> None:
    def serialize_records(
        first_row: dict, filename: str, index_lines: list[bytes]
    ) -> Iterator[bytes]:
        offset = 0
        for row in chain([first_row], rows):
            capture, original = (
                page and Capture(**page, digest=row["digest"], date=date)
                for page in (row["page"], row["original"])
            )
            record = format_record(capture, row["payload"], original, gzip_level)
            location = {"filename": filename, "offset": offset, "length": len(record)}
            index_lines.append(
                format_index_line(capture, original is not None, location)
            )
            offset += len(record)
            yield record
            if len(index_lines) == _MAX_RECORDS_PER_ARCHIVE:
                return

    resources = []
    for archive_number, first_row in enumerate(rows):
        filename, index_lines = f"data-{archive_number:05}.warc.gz", []
        resources.append(
            _write_member(
                package,
                f"archive/{filename}",
                serialize_records(first_row, filename, index_lines),
            )
        )
        resources.append(
            _write_member(
                package, f"indexes/index-{archive_number:05}.cdxj", sorted(index_lines)
            )
        )
    manifest = {"profile": "data-package", "created": date, "resources": resources}
    _write_member(
        package, "datapackage.json", [json.dumps(manifest, indent=2).encode()]
    )


def _write_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Stream a member into the package uncompressed and return its manifest entry."""
    checksum, size = hashlib.sha256(), 0
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            size += member.write(chunk)
            checksum.update(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "bytes": size,
        "hash": f"sha256:{checksum.hexdigest()}",
    }
