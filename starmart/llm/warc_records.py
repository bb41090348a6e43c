"""Serialize and parse individual WARC 1.1 records and their CDXJ index lines."""

from __future__ import annotations

import json
import string
import uuid
import zlib
from base64 import b32encode
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

from starmart.llm.zip_directory import ArchiveError

REVISIT_MIME = "warc/revisit"
PAGE_ID_HEADER = "WARC-Page-ID"

# Standard WARC profile URI for a revisit whose payload is identical to another record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS


class Capture(NamedTuple):
    """Metadata for a page fetched on ``date``, including the hex SHA-1 digest of its payload."""

    page_id: int | None
    url: str | None
    digest: str
    date: str

    @property
    def target_uri(self) -> str:
        """The URL, percent-encoded for safe use in a header line."""
        return quote(self.url or "about:blank", safe=string.punctuation)

    @property
    def record_id(self) -> str:
        """A deterministic ID that other tasks can derive to reference this record."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps(self)).urn}>"

    @property
    def labelled_digest(self) -> str:
        """The digest in the ``sha1:<base32>`` format used by WARC tools."""
        return f"sha1:{b32encode(bytes.fromhex(self.digest)).decode()}"


class Record(NamedTuple):
    """A parsed WARC record: headers keyed by lowercase name, and payload without HTTP headers."""

    headers: Mapping[str, str]
    payload: bytes

    @property
    def page_id(self) -> int | None:
        """The page ID, or None if the header is missing or not an integer."""
        header_value = self.headers.get(PAGE_ID_HEADER.lower(), "")
        return int(header_value) if header_value.removeprefix("-").isdecimal() else None


def format_record(
    capture: Capture, payload: bytes, original: Capture | None, gzip_level: int
) -> bytes:
    """Serialize a response, or a revisit of ``original`` with no payload, as one gzip member."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _BLANK_LINE
    block += b"" if original else payload
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.target_uri,
        "WARC-Payload-Digest": capture.labelled_digest,
        PAGE_ID_HEADER: capture.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target_uri,
            "WARC-Refers-To-Date": original.date,
        }
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, gzip_level, _GZIP_WINDOW
    )


def parse_record(data: bytes) -> Record:
    """Parse one plain or gzipped record. Raises ArchiveError if it is corrupt or truncated."""
    if data.startswith(_GZIP_MAGIC):
        try:
            data = zlib.decompress(data, _GZIP_WINDOW)
        except zlib.error as error:
            raise ArchiveError(f"A record cannot be decompressed: {error}") from error
    header_bytes, _, body = data.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip() for name, _, value in fields}
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise ArchiveError("An index entry does not point at a whole WARC record")
    block = body[: int(length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    return Record(headers, block.partition(_BLANK_LINE)[2] if is_http else block)


def format_index_line(
    capture: Capture, is_revisit: bool, location: Mapping[str, object]
) -> bytes:
    """Format a record's CDXJ line. ``location`` holds ``filename``, ``offset`` and ``length``."""
    url = capture.target_uri
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    sort_key = f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"
    mime = REVISIT_MIME if is_revisit else "text/html"
    fields = {"url": url, "mime": mime, "digest": capture.labelled_digest, **location}
    timestamp = "".join(filter(str.isdigit, capture.date))
    return f"{sort_key} {timestamp} {json.dumps(fields)}\n".encode()


def parse_index_line(line: bytes) -> dict | None:
    """Parse the JSON fields of a CDXJ line, or return None for a blank or metadata line."""
    if not line.strip() or line.startswith(b"!meta "):
        return None
    try:
        return json.loads(line.split(b" ", 2)[-1])
    except ValueError as error:
        raise ArchiveError(f"This is not a CDXJ line: {line[:100]!r}") from error
