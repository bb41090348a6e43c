"""Deterministic deduplication by key, based on arrival order.

``dropDuplicates`` keeps an arbitrary row, and a window sends all rows of a key to one task. These
aggregations pick a deterministic row and combine hot keys map-side before the shuffle.

Inputs must have an ``ARRIVAL`` column. Results contain the key and value columns, the key's
``FIRST_ARRIVAL`` and the kept row's ``VERSION``. The row with the highest version is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.model import BIGINT, column

ARRIVAL = "_arrival"
FIRST_ARRIVAL = "_first_arrival"
VERSION = "_version"

_VERSION_PARTS = ("batch", "file", "record", "entry")
VERSION_FIELD = column(
    VERSION, StructType([column(part, BIGINT) for part in _VERSION_PARTS])
)


def _position(*values: str) -> str:
    parts = (
        f"bigint(coalesce({value}, 0)) AS {part}"
        for part, value in zip(_VERSION_PARTS, values)
    )
    return f"struct({', '.join(parts)})"


def arrival_position(
    batch_date: str, file: str, record: str, entry: str = "0"
) -> Column:
    """Build a row's sortable position in its feed. Parts that a source lacks may be null."""
    return F.expr(
        f"{_position(f'unix_date({batch_date})', file, record, entry)} AS {ARRIVAL}"
    )


def deduplicate_keep_last(
    df: DataFrame, key_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Keep the latest record for each key, by arrival order."""
    return _keep_max_version(df, key_columns, value_columns, version=ARRIVAL)


def deduplicate_keep_first_in_latest_batch(
    df: DataFrame, key_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Keep each key's first record from the latest batch that contains the key."""
    # Bitwise NOT reverses the sort order of a 64-bit integer without overflowing.
    version = _position(
        f"{ARRIVAL}.batch", f"~{ARRIVAL}.file", f"~{ARRIVAL}.record", "0"
    )
    return _keep_max_version(df, key_columns, value_columns, version)


def deduplicate_within_batch(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``columns`` within each file or batch, keeping the first record.

    Aggregating a struct forces a sort aggregation, while a plain number allows a hash aggregation.
    For low-cardinality columns, this step removes nearly all rows ahead of that sort.
    """
    return (
        df.selectExpr(*columns, f"{ARRIVAL}.*")
        .groupBy(*columns, "batch", "file")
        .agg(F.expr(f"{_position('batch', 'file', 'min(record)', '0')} AS {ARRIVAL}"))
        .drop("batch", "file")
    )


def _keep_max_version(
    df: DataFrame,
    key_columns: Sequence[str],
    value_columns: Sequence[str],
    version: str,
) -> DataFrame:
    fields_sql = ", ".join([f"{version} AS {VERSION}", *value_columns])
    return (
        df.groupBy(*key_columns)
        .agg(
            F.expr(f"max(struct({fields_sql})) AS kept"),
            F.expr(f"min({ARRIVAL}) AS {FIRST_ARRIVAL}"),
        )
        .selectExpr(*key_columns, "kept.*", FIRST_ARRIVAL)
    )
