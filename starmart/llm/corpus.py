"""Document keys and ordering for a corpus, with helpers to join results back to its rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tasks import unique_column_name
from starmart.operators.joins import find_skewed_keys, salted_join

KEY = ("id", "variant")
KEY_TYPE = "struct<id: bigint, variant: bigint>"

# Maps each output column name to its aggregate function and input expression.
Totals = Mapping[str, tuple[Callable[[Column], Column], Column]]

# Maximum number of 64-bit IDs to broadcast. This many use about 50 MB per executor.
MAX_BROADCAST_IDS = 1_000_000

# A null ID sorts as the maximum ID and is distinguished from it by a variant of at least 2**62.
_MAX_ID = 2**63 - 1
_WITHOUT_ID = 2**62


@dataclass(frozen=True)
class Corpus:
    """A table whose rows are identified and ordered by ``KEY``, even with null or duplicate IDs.

    Rows are ordered by integer ID, with nulls last. Ties are broken by ``variant``, a hash of the
    content. Rows with the same ID and variant are treated as the same document.
    """

    table: DataFrame
    id: Column
    variant: Column
    content: Column
    has_unique_ids: bool

    @classmethod
    def of(cls, df: DataFrame, id_column: str, content: Column) -> Corpus:
        """Build a corpus, scanning only IDs. Hash content only if any ID is null or duplicated."""
        source_id = F.col(id_column).cast("bigint")
        is_unique = has_unique_ids(df, id_column)
        content_hash = F.shiftrightunsigned(F.xxhash64(content), 2)
        content_hash += F.when(source_id.isNull(), _WITHOUT_ID).otherwise(0)
        variant = F.lit(0).cast("bigint") if is_unique else content_hash
        return cls(
            df, F.coalesce(source_id, F.lit(_MAX_ID)), variant, content, is_unique
        )

    @property
    def rows(self) -> DataFrame:
        """The table projected to ``id``, ``variant`` and ``content``."""
        return self.table.select(self.id, self.variant, self.content).toDF(
            *KEY, "content"
        )

    def documents(self, keys_df: DataFrame) -> DataFrame:
        """Return deduplicated ``rows`` for a join with ``keys_df``; may include unmatched rows.

        If its IDs are few enough to broadcast, a semi join drops the others before any shuffle.
        """
        df = self.rows
        ids_df = keys_df.select("id").distinct()
        if ids_df.count() <= MAX_BROADCAST_IDS:
            df = df.join(F.broadcast(ids_df), "id", "left_semi")
        return df if self.has_unique_ids else df.dropDuplicates(list(KEY))

    def with_results(self, results: DataFrame) -> tuple[DataFrame, str]:
        """Left join ``results`` as a struct column; return the DataFrame and that column's name."""
        name = unique_column_name(self.table, "result")
        condition = (F.col(name)["id"] == self.id) & (
            F.col(name)["variant"] == self.variant
        )
        return (
            self.table.join(
                results.select(F.struct("*").alias(name)), condition, "left"
            ),
            name,
        )

    def with_components(self, components_df: DataFrame, count_column: str) -> DataFrame:
        """Add ``component_id``, ``kept`` and the ``count_column`` from ``components_df``.

        ``components_df`` holds the ``KEY`` of each document's ``root``. Missing ones are singletons.
        """
        joined_df, result_column = self.with_results(components_df)
        doc_key = F.struct(self.id.alias("id"), self.variant.alias("variant"))
        root = F.coalesce(F.col(result_column)["root"], doc_key)
        new_columns = {
            count_column: F.coalesce(F.col(result_column)[count_column], F.lit(0)),
            "component_id": F.when(root["variant"] < _WITHOUT_ID, root["id"]),
            "kept": root == doc_key,
        }
        return joined_df.withColumns(new_columns).drop(result_column)


def has_unique_ids(df: DataFrame, id_column: str) -> bool:
    """Return whether all IDs are unique and non-null."""
    id_counts = df.groupBy(F.col(id_column).alias("id")).count()
    return id_counts.filter("id IS NULL OR count > 1").count() == 0


def text_of(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction so that boundary comparisons are exact."""
    if not 0.001 <= threshold <= 1:
        raise ValueError(f"The threshold must be from 0.001 to 1, not {threshold}")
    return Fraction(threshold).limit_denominator(1000)


def spread_join(
    df: DataFrame,
    groups_df: DataFrame,
    key: str,
    how: str = "inner",
    by: Sequence[str] = KEY,
) -> DataFrame:
    """Join each row to its group, salting skewed keys. Rows with equal ``by`` values share a salt.

    Detecting skew takes an extra scan of ``df``, so it should come from a materialized table.
    """
    return salted_join(
        df, groups_df, [key], how, find_skewed_keys(df, [key]), F.struct(*by)
    )


def with_salt(df: DataFrame, *columns: str) -> DataFrame:
    """Add a ``salt`` column: the hash of ``columns`` modulo the number of shuffle partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("salt", F.pmod(F.xxhash64(*columns), F.lit(num_partitions)))


def aggregate_by_salt(df: DataFrame, keys: Sequence[str], aggs: Totals) -> DataFrame:
    """Compute min, max or sum aggregates by ``keys``, repeating the result for each ``salt``.

    Joining back on the keys and salt then avoids shuffling a whole group to one partition.
    """
    partial_df = df.groupBy(*keys, "salt").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggs.items())
    )
    window = Window.partitionBy(*keys)
    return partial_df.withColumns(
        {
            name: agg_func(F.col(name)).over(window)
            for name, (agg_func, _) in aggs.items()
        }
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggs: Totals
) -> DataFrame:
    """Add group aggregates to each row. Requires the ``KEY`` columns and non-null ``keys``."""
    salted_df = with_salt(df, *KEY)
    return salted_df.join(
        aggregate_by_salt(salted_df, keys, aggs), [*keys, "salt"]
    ).drop("salt")
