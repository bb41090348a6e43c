"""Locate ZIP members using only range reads of the central directory and local headers."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class ArchiveError(ValueError):
    """Raised when a package or record is corrupt or cannot be read in place."""


class _RecordLayout(NamedTuple):
    signature: bytes
    fields: struct.Struct

    def unpack(self, data: bytes, start: int = 0) -> tuple:
        if (
            not data.startswith(self.signature, start)
            or len(data) < start + self.fields.size
        ):
            raise ArchiveError(
                f"The ZIP record {self.signature!r} is missing or cut off"
            )
        return self.fields.unpack_from(data, start)


# ZIP record signatures and layouts. Only the required fields are unpacked.
_END_OF_CENTRAL_DIR = _RecordLayout(b"PK\x05\x06", struct.Struct("<4xH4xHIIH"))
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", struct.Struct("<8xQ4x"))
_ZIP64_END_OF_CENTRAL_DIR = _RecordLayout(b"PK\x06\x06", struct.Struct("<16xI12xQQQ"))
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", struct.Struct("<8xHH8xIIHHH8xI"))
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", struct.Struct("<26xHH"))

_MAX_COMMENT_BYTES = 0xFFFF
_SEE_ZIP64, _ZIP64_EXTRA = 0xFFFFFFFF, 1
_ENCRYPTED_FLAG, _UTF8_FLAG = 1, 1 << 11


class Member(NamedTuple):
    """A ZIP member stored as ``length`` bytes at file ``offset``, compressed with ``method``."""

    name: str
    method: int
    offset: int
    length: int


def list_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members in the central directory. Raises ArchiveError if it cannot be read."""
    entry_count, directory = _read_central_directory(file)
    position = 0
    for _ in range(entry_count):
        entry = _DIRECTORY_ENTRY.unpack(directory, position)
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = entry
        name_end = position + _DIRECTORY_ENTRY.fields.size + name_size
        name = directory[name_end - name_size : name_end]
        extra = directory[name_end : name_end + extra_size]
        position = name_end + extra_size + comment_size
        if flags & _ENCRYPTED_FLAG:
            raise ArchiveError(f"The member {name!r} is encrypted")

        _, compressed_size, header_offset = _resolve_zip64_values(
            extra, uncompressed_size, compressed_size, header_offset
        )
        # The local header has its own extra field, which may differ from the central directory's.
        header_size = _LOCAL_HEADER.fields.size
        header_size += sum(
            _LOCAL_HEADER.unpack(file.read_at(header_size, header_offset))
        )
        encoding = "utf-8" if flags & _UTF8_FLAG else "cp437"
        yield Member(
            name.decode(encoding), method, header_offset + header_size, compressed_size
        )


def _read_central_directory(file: pa.NativeFile) -> tuple[int, bytes]:
    """Return the entry count and central directory bytes, using the ZIP64 end record if present."""
    tail_size = min(
        file.size(),
        _ZIP64_LOCATOR.fields.size
        + _END_OF_CENTRAL_DIR.fields.size
        + _MAX_COMMENT_BYTES,
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    eocd_offset = _find_end_record(tail)
    disk_number, entry_count, size, offset, _ = _END_OF_CENTRAL_DIR.unpack(
        tail, eocd_offset
    )
    locator_offset = eocd_offset - _ZIP64_LOCATOR.fields.size
    if locator_offset >= 0 and tail.startswith(
        _ZIP64_LOCATOR.signature, locator_offset
    ):
        (zip64_eocd_offset,) = _ZIP64_LOCATOR.unpack(tail, locator_offset)
        disk_number, entry_count, size, offset = _ZIP64_END_OF_CENTRAL_DIR.unpack(
            file.read_at(_ZIP64_END_OF_CENTRAL_DIR.fields.size, zip64_eocd_offset)
        )
    if disk_number or offset + size > file.size():
        raise ArchiveError("The central directory is not within this file")
    return entry_count, file.read_at(size, offset)


def _find_end_record(tail: bytes) -> int:
    """Return the offset of the end of central directory (EOCD) record in ``tail``.

    The signature can also appear in the archive comment, so the comment length must match too.
    """
    start = len(tail)
    while (start := tail.rfind(_END_OF_CENTRAL_DIR.signature, 0, start)) >= 0:
        comment_size = len(tail) - start - _END_OF_CENTRAL_DIR.fields.size
        if (
            comment_size >= 0
            and _END_OF_CENTRAL_DIR.unpack(tail, start)[-1] == comment_size
        ):
            return start
    raise ArchiveError("This is not a ZIP file, or its end is cut off")


def _resolve_zip64_values(extra: bytes, *values: int) -> list[int]:
    """Replace overflowed 32-bit values with those from the ZIP64 extra field, in order."""
    zip64_values: list[int] = []
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        body = extra[4 : 4 + size]
        extra = extra[4 + size :]
        if header_id == _ZIP64_EXTRA:
            zip64_values += struct.unpack_from(f"<{len(body) // 8}Q", body)
    if len(zip64_values) < values.count(_SEE_ZIP64):
        raise ArchiveError("A directory entry lacks its ZIP64 sizes")
    return [zip64_values.pop(0) if value == _SEE_ZIP64 else value for value in values]
