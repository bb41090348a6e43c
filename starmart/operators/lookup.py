"""Surrogate key lookups for large dimensions that avoid shuffling the order lines' string keys.

Each distinct natural key in a batch is matched to the dimension once, by value. The order lines
then join on a 64-bit hash of the key, which is exact because the hashes are checked for collisions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.model import StarTable
from starmart.operators.dedup import ARRIVAL
from starmart.operators.joins import find_skewed_keys, can_broadcast_keys, salted_join
from starmart.sources.scratch import ScratchDir


def _hash(dimension: StarTable) -> Column:
    return F.xxhash64(*dimension.natural_key)


@dataclass(frozen=True)
class KeyLookup:
    """Maps ``size`` natural key hashes to surrogate keys; ``missing`` counts the unmatched ones."""

    dimension: StarTable
    rows: DataFrame
    size: int
    missing: int

    @classmethod
    def of(
        cls, dimension: StarTable, keys_df: DataFrame, scratch: ScratchDir
    ) -> KeyLookup | None:
        """Build a lookup from all natural keys in a batch, each with its surrogate key or null.

        Returns None on a hash collision, in which case the caller must join on the natural key.
        """
        key = dimension.primary_key
        hash_col = f"_{dimension.primary_key}_hash"
        df = scratch.materialize(keys_df.select(_hash(dimension).alias(hash_col), key))
        size, unique, matched = df.agg(
            F.count("*"), F.count_distinct(hash_col), F.count(key)
        ).first()
        return cls(dimension, df, size, size - matched) if unique == size else None

    @property
    def hash_column(self) -> str:
        return self.rows.columns[0]

    def flag_missing(self, lines: DataFrame, flag_col: str) -> DataFrame:
        """Add ``flag_col``: true if no dimension row matches, else null. Joins only missing keys."""
        unmatched_df = self.rows.filter(F.isnull(self.dimension.primary_key))
        unmatched_df = unmatched_df.select(
            self.hash_column, F.lit(True).alias(flag_col)
        )
        hashed_df = lines.withColumn(self.hash_column, _hash(self.dimension))
        return _join_lookup(hashed_df, unmatched_df, self.missing, hashed_df)


def apply_key_lookups(lines: DataFrame, lookups: Sequence[KeyLookup]) -> DataFrame:
    """Add surrogate keys, computing all hashes first so that no shuffle needs the natural keys."""
    hash_cols = {lookup.hash_column: _hash(lookup.dimension) for lookup in lookups}
    joined_df = hashed_df = lines.withColumns(hash_cols)
    for lookup in lookups:
        joined_df = _join_lookup(joined_df, lookup.rows, lookup.size, hashed_df)
    return joined_df


def _join_lookup(
    lines: DataFrame, lookup: DataFrame, size: int, base_df: DataFrame
) -> DataFrame:
    """Left join on the key hash. Shuffle joins detect skew in ``base_df``, the pre-join lines."""
    hash_col = lookup.columns[0]
    if can_broadcast_keys(lines.sparkSession, size):
        return lines.join(F.broadcast(lookup), hash_col, "left").drop(hash_col)
    skewed_keys = find_skewed_keys(base_df, [hash_col])
    return salted_join(lines, lookup, [hash_col], "left", skewed_keys, ARRIVAL).drop(
        hash_col
    )
