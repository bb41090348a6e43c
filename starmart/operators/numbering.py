"""Global row numbers and running sums without moving all rows into a single partition.

Rows are range-partitioned, sorted and materialized, which keeps their positions stable across task
retries. Only the per-partition totals are collected, to compute the offsets of later partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators import bitsets
from starmart.operators.bitsets import BITS, ROWS, WORD
from starmart.operators.joins import can_broadcast_keys
from starmart.sources.scratch import ScratchDir

_RANGE, _POSITION = "_range", "_position"

# monotonically_increasing_id() stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1

# Up to this many rows, sorting in a single task is faster than sampling and shuffling.
_ROWS_OF_ONE_RANGE = 200_000

# Sorting bitset words instead of rows only pays off with at least this many rows per word.
_MIN_ROWS_PER_WORD = 4

# A broadcast word, including its batch, file and offset, uses as much memory as this many keys.
_KEYS_PER_WORD = 3


def _with_partition_positions(
    df: DataFrame, order_by: Sequence[Column | str], scratch: ScratchDir
) -> DataFrame:
    """Sort within partitions and materialize each row with its partition ID and 1-based position."""
    return scratch.materialize(
        df.sortWithinPartitions(*order_by).selectExpr(
            "*",
            f"spark_partition_id() AS {_RANGE}",
            f"(monotonically_increasing_id() & {_POSITION_MASK}) + 1 AS {_POSITION}",
        )
    )


def _partition_offset(totals: Mapping[int, int | Decimal]) -> Column:
    """Return the sum of ``totals`` over all partitions preceding each row's partition."""
    ordered = (totals.get(index) or 0 for index in range(max(totals, default=0)))
    return F.expr(
        f"array({', '.join(map(str, accumulate(ordered, initial=0)))})[{_RANGE}]"
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    scratch: ScratchDir,
    running_sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add 1-based row numbers sorted by ``order_by``, which must have no ties.

    ``running_sums`` maps each additional output column to the source column it accumulates.
    """
    running_sums = running_sums or {}
    sorted_df = _with_partition_positions(
        df.repartitionByRange(*order_by), order_by, scratch
    )
    sums = [
        F.sum(source_col).alias(output_col)
        for output_col, source_col in running_sums.items()
    ]
    totals = sorted_df.groupBy(_RANGE).agg(F.count("*").alias(name), *sums).collect()

    def get_offset(total_col: str) -> Column:
        return _partition_offset({row[_RANGE]: row[total_col] for row in totals})

    window = Window.partitionBy(_RANGE).orderBy(_POSITION)
    new_cols = {name: get_offset(name) + F.col(_POSITION)}
    for output_col, source_col in running_sums.items():
        new_cols[output_col] = get_offset(output_col) + F.sum(source_col).over(window)
    return sorted_df.withColumns(new_cols).drop(_RANGE, _POSITION)


def number_rows_with_known_count(
    df: DataFrame,
    count: int,
    order_by: Sequence[Column | str],
    name: str,
    scratch: ScratchDir,
) -> DataFrame:
    """Number rows like ``number_rows``, using a single partition when ``count`` is small."""
    if count > _ROWS_OF_ONE_RANGE:
        return number_rows(df, order_by, name, scratch)
    sorted_df = _with_partition_positions(df.coalesce(1), order_by, scratch)
    return sorted_df.withColumn(name, F.col(_POSITION)).drop(_RANGE, _POSITION)


def number_rows_by_arrival(
    df: DataFrame, count: int, arrival_col: str, name: str, scratch: ScratchDir
) -> DataFrame:
    """Number ``count`` rows from 1 in feed order, without shuffling them where possible.

    Record numbers are packed into a bitset, and only its words are sorted. A row's number is the
    count of set bits up to and including its own. Falls back to sorting the rows if record numbers
    are duplicated or sparse.
    """
    if not bitsets.should_use_bitset(count):
        return number_rows_with_known_count(df, count, [arrival_col], name, scratch)
    source = {
        "_batch": F.col(arrival_col)["batch"],
        "_file": F.col(arrival_col)["file"],
    }
    record = f"{arrival_col}.record"
    word_key = [*source, WORD]
    tagged_df = df.withColumns(source)
    bitset = scratch.materialize(bitsets.build_bitset(tagged_df, record, list(source)))
    word_count, record_count = bitset.agg(
        F.count("*"), F.sum(F.bit_count(BITS))
    ).first()
    is_dense = record_count == count and word_count * _MIN_ROWS_PER_WORD <= count
    if not (
        is_dense and can_broadcast_keys(df.sparkSession, word_count * _KEYS_PER_WORD)
    ):
        return number_rows_with_known_count(df, count, [arrival_col], name, scratch)

    sums = number_rows(bitset, word_key, "_word_no", scratch, {"_through": ROWS})
    offsets = scratch.materialize(
        sums.selectExpr(*word_key, BITS, f"_through - {ROWS} AS _before")
    )
    return (
        tagged_df.withColumn(WORD, bitsets.word(record))
        .join(F.broadcast(offsets), word_key, "left")
        .withColumn(name, F.col("_before") + bitsets.rank_in_word(record))
        .drop(*offsets.columns)
    )
