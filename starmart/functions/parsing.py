"""Strict parsers for string columns. Malformed or overflowing values return null and never raise.

Spark's casts accept padding, exponents and signs, so each value is first validated against a
regex. The patterns end in ``\\z`` because ``$`` would allow a trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

PLAIN_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"
_INTEGER = r"\A-?[0-9]+\z"
_MONTH_DAY_YEAR = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def _when_matches(col: str, pattern: str, value: str) -> Column:
    return F.expr(f"CASE WHEN {col} RLIKE r'{pattern}' THEN {value} END")


def parse_date(col: str) -> Column:
    """Parse a valid month/day/year date, with or without leading zeros.

    Casting is faster than using a date pattern, and is independent of time zone and parser policy.
    """
    year_first = (
        f"right({col}, 4) || '-' || replace(substring_index({col}, '/', 2), '/', '-')"
    )
    return _when_matches(col, _MONTH_DAY_YEAR, f"try_cast({year_first} AS date)")


def parse_decimal(col: str, data_type: DataType) -> Column:
    """Parse a decimal string, rounding half away from zero to the scale of ``data_type``."""
    return _when_matches(
        col, PLAIN_NUMBER, f"try_cast({col} AS {data_type.simpleString()})"
    )


def parse_whole_part(col: str, data_type: DataType) -> Column:
    """Parse a decimal string, truncating the fractional part."""
    int_part = f"substring_index({col}, '.', 1)"
    return _when_matches(
        col, PLAIN_NUMBER, f"try_cast({int_part} AS {data_type.simpleString()})"
    )


def parse_bigint(col: str) -> Column:
    """Parse a string of digits, with an optional minus sign, as a 64-bit integer."""
    return _when_matches(col, _INTEGER, f"try_cast({col} AS bigint)")
