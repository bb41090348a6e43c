"""Read WARC records directly from ZIP packages, such as WACZ files, without extracting them.

Each step is distributed and returns a DataFrame that can be inspected or filtered:

1. ``read_members`` parses each package's central directory to locate its archives and indexes.
2. ``read_index`` reads the CDXJ indexes in byte-range splits to locate every record.
3. ``read_records`` range-reads only the requested records, so many tasks can share one package.

A corrupt package or record fails the job with ``ArchiveError``; nothing is skipped.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import slice_by_weight
from starmart.llm.storage import locate
from starmart.llm.tasks import SLICE_BYTES, Columns, map_batches
from starmart.llm.warc_records import (
    REVISIT_MIME,
    Record,
    parse_index_line,
    parse_record,
)
from starmart.llm.zip_directory import (
    DEFLATED,
    STORED,
    ArchiveError,
    Member,
    list_members,
)
from starmart.operators.joins import prepare_for_skew_join
from starmart.sources.scratch import save

_INDEX_NAME_PATTERN = r"(^|/)indexes/.*\.cdxj?(\.gz)?$"

_MEMBER_SCHEMA = "package string, name string, method int, offset bigint, length bigint"
_ENTRY_SCHEMA = "url string, mime string, digest string, package string, offset bigint, length bigint"
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_id string, record_type string, refers_to bigint, "
    "payload binary"
)

# Records at most this many bytes apart are coalesced into a single range read.
_MAX_GAP_BYTES = 1 << 14
_READ_BUFFER_BYTES = 1 << 18
_INDEX_BATCH_SIZE = 10_000


class _RecordLocation(NamedTuple):
    package: str
    offset: int
    length: int


def read_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the member locations of every ``.wacz`` and ``.zip`` file under ``folder``."""
    options = {"pathGlobFilter": "*.{wacz,zip}", "recursiveFileLookup": "true"}
    packages_df = (
        spark.read.format("binaryFile").options(**options).load(folder).select("path")
    )
    return map_batches(packages_df, _list_packages, _MEMBER_SCHEMA)


def read_index(
    spark: SparkSession, folder: str, *, split_bytes: int = 16 << 20
) -> DataFrame:
    """Return one row per indexed record with its ``url``, ``mime``, ``digest`` and byte range.

    An uncompressed index is read in splits of ``split_bytes``. A compressed index is streamed by a
    single task.
    """
    is_splittable = (F.col("method") == STORED) & ~F.col("name").endswith(".gz")
    split_size = F.when(is_splittable, split_bytes).otherwise(F.col("length") + 1)
    splits_df = (
        read_members(spark, folder)
        .filter(F.col("name").rlike(_INDEX_NAME_PATTERN))
        .withColumn("start", F.explode(F.sequence(F.lit(0), "length", split_size)))
        .withColumn("stop", F.when(is_splittable, F.col("start") + split_size))
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = splits_df.repartition(num_partitions, "package", "name", "start")
    return map_batches(partitioned_df, _list_records, _ENTRY_SCHEMA)


def read_records(
    index: DataFrame, predicate: Column | str = "true", *, split_bytes: int = 4 << 20
) -> DataFrame:
    """Read the records in ``index`` that match ``predicate``, each with its full ``payload``.

    A revisit is resolved to a record with the same digest anywhere in ``index``: it gets that
    record's payload, and its page ID as ``refers_to``. Both are null if there is no match. Payloads
    are returned as stored, without decoding HTTP transfer or content encodings.
    """
    entries_df = index.withColumn("place", F.struct(*_RecordLocation._fields))
    is_revisit = F.col("mime").eqNullSafe(REVISIT_MIME)
    originals_df = (
        entries_df.filter(~is_revisit)
        .groupBy("digest")
        .agg(F.min("place").alias("original"))
    )
    revisits_df = (
        entries_df.filter(predicate)
        .filter(is_revisit)
        .join(prepare_for_skew_join(originals_df), "digest", "left")
    )
    non_revisits_df = (
        entries_df.filter(predicate)
        .filter(~is_revisit)
        .withColumn("original", F.col("place"))
    )
    locations_df = non_revisits_df.unionByName(revisits_df).select("place", "original")

    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split_id = F.floor(F.col("place.offset") / split_bytes)
    partitioned_df = locations_df.repartition(num_partitions, "place.package", split_id)
    return map_batches(
        partitioned_df.sortWithinPartitions("place"), _read_places, _RECORD_SCHEMA
    )


def read_packages(
    spark: SparkSession, folder: str, predicate: Column | str = "true"
) -> DataFrame:
    """Read matching records from all packages under ``folder``. Empty if there are no packages."""
    return read_records(save(read_index(spark, folder)), predicate)


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    file_system, path = locate(package)
    try:
        with file_system.open_input_file(path) as file:
            yield file
    except ArchiveError as error:
        raise ArchiveError(f"{package}: {error}") from error


def _rows_to_columns(schema: str, rows: list[tuple]) -> Columns:
    names = [field.split()[0] for field in schema.split(",")]
    return {
        name: [row[position] for row in rows] for position, name in enumerate(names)
    }


def _list_packages(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for package in (path for batch in batches for path in batch["path"].to_pylist()):
        with _open_package(package) as file:
            yield _rows_to_columns(
                _MEMBER_SCHEMA, [(package, *member) for member in list_members(file)]
            )


def _list_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    entries = []
    for split in (row for batch in batches for row in batch.to_pylist()):
        for entry in _read_index_entries(**split):
            entries.append(entry)
            if len(entries) == _INDEX_BATCH_SIZE:
                yield _rows_to_columns(_ENTRY_SCHEMA, entries)
                entries = []
    yield _rows_to_columns(_ENTRY_SCHEMA, entries)


def _read_index_entries(
    package: str, start: int, stop: int | None, **member_fields: object
) -> Iterator[tuple]:
    with _open_package(package) as file:
        archives = {
            member.name.rpartition("archive/")[2]: member
            for member in list_members(file)
        }
        lines = _read_lines(file, Member(**member_fields), start, stop)
        for fields in filter(None, map(parse_index_line, lines)):
            archive = archives.get(fields["filename"])
            if archive is None or archive.method != STORED:
                raise ArchiveError(f"{fields['filename']} is not a stored member")
            offset, length = int(fields["offset"]), int(fields["length"])
            if min(offset, length) < 0 or offset + length > archive.length:
                raise ArchiveError(f"An index entry lies outside {archive.name}")
            metadata = (fields.get(name) for name in ("url", "mime", "digest"))
            yield *metadata, package, archive.offset + offset, length


def _read_lines(
    file: pa.NativeFile, member: Member, start: int, stop: int | None
) -> Iterator[bytes]:
    """Yield the lines of a ZIP member that begin in the byte range ``[start, stop)``."""
    position = max(start - 1, 0)
    stream = io.BufferedReader(_MemberStream(file, member, position))
    stream = gzip.open(stream) if member.name.endswith(".gz") else stream
    position += len(stream.readline()) if start else 0
    while (stop is None or position < stop) and (line := stream.readline()):
        yield line
        position += len(line)


class _MemberStream(io.RawIOBase):
    """Readable stream over the contents of a ZIP member, backed by range reads."""

    def __init__(self, file: pa.NativeFile, member: Member, start: int):
        if member.method not in (STORED, DEFLATED):
            raise ArchiveError(
                f"{member.name} is packed by the unknown method {member.method}"
            )
        end = member.offset + member.length
        offsets = range(member.offset + start, end, _READ_BUFFER_BYTES)
        chunks = (
            file.read_at(min(_READ_BUFFER_BYTES, end - offset), offset)
            for offset in offsets
        )
        inflate = zlib.decompressobj(-zlib.MAX_WBITS).decompress
        self._chunks = filter(
            None, chunks if member.method == STORED else map(inflate, chunks)
        )
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._current.readinto(buffer):
            return bytes_read
        self._current = io.BytesIO(next(self._chunks, b""))
        return self._current.readinto(buffer)


def _read_places(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        sizes = sum(
            column.flatten()[-1].fill_null(0).to_numpy() for column in batch.columns
        )
        for row_slice in slice_by_weight(sizes, SLICE_BYTES):
            locations, original_locations = (
                [
                    location and _RecordLocation(**location)
                    for location in column.to_pylist()
                ]
                for column in batch[row_slice].columns
            )
            records = dict(_fetch_records({*locations, *original_locations} - {None}))
            pairs = zip(
                map(records.get, locations), map(records.get, original_locations)
            )
            yield _rows_to_columns(
                _RECORD_SCHEMA, [_record_to_row(*pair) for pair in pairs]
            )


def _record_to_row(record: Record, original: Record | None) -> tuple:
    header_values = map(
        record.headers.get, ("warc-target-uri", "warc-record-id", "warc-type")
    )
    refers_to = original.page_id if original and original is not record else None
    return record.page_id, *header_values, refers_to, original and original.payload


def _fetch_records(
    locations: set[_RecordLocation],
) -> Iterator[tuple[_RecordLocation, Record]]:
    """Read and parse records, coalescing nearby records into a single range read."""
    for package, package_locations in groupby(
        sorted(locations), lambda location: location.package
    ):
        read_groups, coalesce_limit = [], -1
        for location in package_locations:
            if location.offset > coalesce_limit:
                read_groups.append([])
            read_groups[-1].append(location)
            coalesce_limit = location.offset + location.length + _MAX_GAP_BYTES
        with _open_package(package) as file:
            for group in read_groups:
                start, end = group[0].offset, max(
                    location.offset + location.length for location in group
                )
                data = file.read_at(end - start, start)
                for location in group:
                    relative_offset = location.offset - start
                    yield location, parse_record(
                        data[relative_offset : relative_offset + location.length]
                    )
