"""Text cleaning functions."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the separators U+001C to U+001F. The highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip_white_space(text: str) -> Column:
    """Strip leading and trailing whitespace. Spark's default ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def url_host(url: str) -> Column:
    """Extract the host from a URL and lowercase its ASCII letters. The scheme is optional."""
    host = F.regexp_extract(url, r"\A(?:[A-Za-z]+://)?([^/?#:]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, preserving order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
