"""Bitsets over 64-bit keys, stored as one row per word of 64 consecutive keys.

Sequential keys, even with gaps, need far fewer words than rows. Sparse keys need up to one word
each, which saves no space but is still exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD, BITS, ROWS = "_word", "_bits", "_rows"

# Up to this row count, a shuffle is faster than the extra jobs needed to build a bitset.
PACK_ABOVE_ROWS = 200_000


def should_use_bitset(row_count: int) -> bool:
    """Return whether to try a bitset instead of shuffling ``row_count`` rows."""
    return row_count > PACK_ABOVE_ROWS


def word(key: str) -> Column:
    """Return the index of the word that contains the key's bit."""
    return F.shiftright(key, 6)


def _bit_mask(key: str) -> Column:
    return F.expr(f"shiftleft(1L, int({key} & 63))")


def build_bitset(df: DataFrame, key: str, by: Sequence[Column | str] = ()) -> DataFrame:
    """Aggregate keys into a ``BITS`` mask and a ``ROWS`` count per group and ``WORD``."""
    return df.groupBy(*by, word(key).alias(WORD)).agg(
        F.bit_or(_bit_mask(key)).alias(BITS), F.count("*").alias(ROWS)
    )


def filter_by_bitset(
    df: DataFrame, key: str, bitset: DataFrame, members: bool
) -> DataFrame:
    """Keep rows whose key is in the broadcast ``bitset``, or the rest if ``members`` is false.

    A null key is never a member.
    """
    joined_df = df.join(
        F.broadcast(bitset.select(WORD, BITS)), word(key) == F.col(WORD), "left"
    )
    is_member = F.coalesce(F.col(BITS).bitwiseAND(_bit_mask(key)) != 0, F.lit(False))
    return joined_df.filter(is_member if members else ~is_member).drop(WORD, BITS)


def rank_in_word(key: str) -> Column:
    """Count the keys in ``BITS`` that are less than or equal to ``key``."""
    return F.expr(f"bit_count(shiftleft({BITS}, 63 - int({key} & 63)))")


def has_unique_keys(df: DataFrame, key: str) -> bool:
    """Return whether ``key`` is unique. Two nulls count as duplicates."""
    return (
        build_bitset(df, key)
        .filter(f"{ROWS} > coalesce(bit_count({BITS}), 1)")
        .isEmpty()
    )
