"""Join helpers for inputs of very different sizes and for skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import bitsets
from starmart.operators.concurrency import run_concurrently
from starmart.operators.unions import union_all
from starmart.sources.tables import create_small_df

# Maximum number of 64-bit keys to broadcast. This many use about 200 MB per executor.
MAX_BROADCAST_KEYS = 4_000_000

# Memory per broadcast key, also used to count wider rows against the broadcast limit.
_BYTES_PER_KEY = 50

# Prefiltering a table before a join only pays off with at least this many rows per filter key.
_MIN_ROWS_PER_KEY = 4

# Skewed keys are split into slices of at most 1/8 of a shuffle partition. Skew detection samples
# about _SAMPLES_PER_SLICE rows per slice.
_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 50


@dataclass(frozen=True)
class TableStats:
    """A table's row count and the maximum of selected bigint columns (0 if there are no values)."""

    rows: int
    highest: dict[str, int]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> TableStats:
        """Compute statistics in a single pass that reads only ``columns``."""
        max_exprs = (f"coalesce(max({name}), 0)" for name in columns)
        row_count, *max_values = df.selectExpr("count(*)", *max_exprs).first()
        return cls(row_count, dict(zip(columns, max_values)))

    @classmethod
    def of_each(cls, tables: Mapping[str, DataFrame]) -> dict[str, TableStats]:
        """Compute statistics for all columns of ``tables`` in one pass, omitting empty tables."""
        tagged_df = union_all(
            df.withColumn("_table", F.lit(name)) for name, df in tables.items()
        )
        max_exprs = (
            f"nvl(max({col}), 0) AS {col}"
            for col in tagged_df.columns
            if col != "_table"
        )
        stats = tagged_df.groupBy("_table").agg(
            F.expr("count(*) AS _rows"), *map(F.expr, max_exprs)
        )
        return {
            row._table: cls(
                row._rows, {col: row[col] for col in tables[row._table].columns}
            )
            for row in stats.collect()
        }


@dataclass(frozen=True)
class KeySet:
    """A DataFrame of filter keys, with an upper bound on the key count.

    Small key sets are broadcast, so a small batch can filter a large table during the scan. String
    and composite keys are broadcast as 64-bit hashes. Large sets of 64-bit keys are broadcast as a
    bitset if it is small enough.
    """

    keys: DataFrame
    size: int

    def remove_from(self, df: DataFrame) -> DataFrame:
        """Anti-join ``df`` with these 64-bit keys, shuffling if there are too many to broadcast."""
        if self.size > MAX_BROADCAST_KEYS and self._words is not None:
            return self._sift(df, members=False)
        keys = F.broadcast(self.keys) if self.size <= MAX_BROADCAST_KEYS else self.keys
        return df.join(keys, self.keys.columns, "left_anti") if self.size else df

    def narrow(self, df: DataFrame, stored: TableStats) -> DataFrame:
        """Drop non-matching rows before a shuffle, when filtering is worth the cost.

        The filter is best effort: some or all non-matching rows may remain, so callers must not
        rely on it for correctness. ``stored`` describes the table before these keys were loaded.
        """
        has_many_keys = self.size > min(
            MAX_BROADCAST_KEYS, stored.rows / _MIN_ROWS_PER_KEY
        )
        if (
            has_many_keys
            and bitsets.should_use_bitset(stored.rows)
            and self._words is not None
        ):
            return self._sift(df, members=True)
        if self.size <= MAX_BROADCAST_KEYS:
            return self._filter(df, stored)
        key_col, *other_cols = self.keys.columns
        if other_cols or key_col not in stored.highest:
            return self._distinct(self.keys)._filter(df, stored)
        # Source IDs are increasing, so even a large batch usually has few in the stored ID range.
        is_old = F.col(key_col) <= stored.highest[key_col]
        old_df = self._distinct(self.keys.filter(is_old))._filter(
            df.filter(is_old), stored
        )
        return old_df.unionByName(df.filter(~is_old))

    def prefilter(self, df: DataFrame) -> DataFrame:
        """Drop non-matching rows if the keys can be broadcast. Hash collisions may leave a few."""
        if self.size > MAX_BROADCAST_KEYS:
            return df if self._words is None else self._sift(df, members=True)
        key_hash = F.xxhash64(*self.keys.columns)
        hashes_df = F.broadcast(self.keys.select(key_hash.alias("_wanted")))
        return df.join(hashes_df, key_hash == F.col("_wanted"), "left_semi")

    @cached_property
    def _words(self) -> DataFrame | None:
        """The keys as a bitset, or None unless they are one bigint column and it fits a broadcast."""
        (key_col, dtype), *other_cols = self.keys.dtypes
        if other_cols or dtype != "bigint":
            return None
        bitset = bitsets.build_bitset(self.keys, key_col)
        return (
            bitset if can_broadcast_keys(bitset.sparkSession, bitset.count()) else None
        )

    def _sift(self, df: DataFrame, members: bool) -> DataFrame:
        return bitsets.filter_by_bitset(df, self.keys.columns[0], self._words, members)

    @classmethod
    def _distinct(cls, keys: DataFrame) -> KeySet:
        return cls(keys.distinct(), keys.distinct().count())

    def _filter(self, df: DataFrame, stored: TableStats) -> DataFrame:
        return (
            self.prefilter(df) if self.size * _MIN_ROWS_PER_KEY <= stored.rows else df
        )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Compute the key count and table statistics, then prefilter ``df`` with ``KeySet.narrow``."""
    tasks = [keys.count, partial(TableStats.of, df, keys.columns)]
    key_count, stats = run_concurrently(df.sparkSession, tasks)
    return KeySet(keys, key_count).narrow(df, stats)


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare per-key aggregates for a join back to their potentially skewed source rows.

    Adaptive query execution only splits a skewed partition if both sides come directly from a
    shuffle, but the join would reuse the aggregation's output partitioning. Coalescing to more
    partitions than exist moves no data, but makes Spark treat the partitioning as unknown.
    """
    return aggregated_df.coalesce(2**31 - 1)


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> list[tuple[int, int]]:
    """Return the hash and salt count of each key that would skew a shuffle partition.

    Keys are detected by sampling, which affects the query plan but never the result. Each skewed
    key spans more than one slice, so the partition count bounds the number of keys collected.
    """
    slices = _SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_hash = F.xxhash64(*keys)
    row_count = max(df.count(), 1)
    fraction = min(1.0, slices * _SAMPLES_PER_SLICE / row_count)
    sample_by_key = (
        df.select(key_hash.alias("_key")).sample(fraction, seed=0).groupBy("_key")
    )
    salt_count = F.ceil(F.count("*") / max(fraction * row_count / slices, 1)).alias(
        "_salts"
    )
    return sample_by_key.agg(salt_count).filter("_salts > 1").collect()


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    skewed_keys: Sequence[tuple[int, int]],
    spread_by: Column | str,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the keys from ``find_skewed_keys``.

    Only the rows of ``lookup_df`` with a skewed key are replicated, once per salt.
    """
    if not skewed_keys:
        return df.join(lookup_df, list(keys), how)

    salts = F.broadcast(
        create_small_df(df.sparkSession, skewed_keys, "_key bigint, _salts bigint")
    )
    key_hash = F.xxhash64(*keys)
    salt_count = F.coalesce("_salts", F.lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return side.join(salts, key_hash == F.col("_key"), "left").select(
            *side.columns, salt
        )

    salted = with_salt(df, F.pmod(F.xxhash64(spread_by), salt_count).alias("_salt"))
    exploded = with_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), salt_count - 1)).alias("_salt")
    )
    return salted.join(exploded, [*keys, "_salt"], how).drop("_salt")


def is_auto_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether ``size`` bytes is within Spark's auto-broadcast join threshold."""
    return size <= spark._jconf.autoBroadcastJoinThreshold()


def can_broadcast_keys(spark: SparkSession, keys: int) -> bool:
    """Return whether this many keys fit the broadcast limit and the session allows broadcasts."""
    return keys <= MAX_BROADCAST_KEYS and is_auto_broadcast(spark, 0)


def fits_broadcast(df: DataFrame) -> bool:
    """Measure ``df`` (a 64-bit key plus value columns) and return whether it can be broadcast."""
    str_sizes = [
        f"nvl(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_size = " + ".join([f"{_BYTES_PER_KEY + 8 * len(df.columns)}L", *str_sizes])
    (total_bytes,) = df.selectExpr(f"nvl(sum({row_size}), 0)").first()
    return can_broadcast_keys(df.sparkSession, total_bytes // _BYTES_PER_KEY)
