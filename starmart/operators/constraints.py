"""Not-null, unique and foreign key constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.model import StarTable
from starmart.operators import bitsets
from starmart.operators.unions import union_all
from starmart.sources.warehouse import Snapshot


class Violation(NamedTuple):
    """The number of rows that violate a rule: null, unresolved, repeated or unknown."""

    rule: str
    columns: str
    rows: int


class ConstraintError(ValueError):
    """Raised when a load violates a table's constraints. None of the load is published."""

    def __init__(self, table: StarTable, violations: Sequence[Violation]):
        messages = (f"{v.rows} rows with {v.rule} {v.columns}" for v in violations)
        super().__init__(f"{table.name}: {'; '.join(messages)}")
        self.table = table
        self.violations = list(violations)


def count_nulls(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``rows_checked`` and ``null_rows`` per column, in a single pass."""
    null_counts = [F.expr(f"count_if({name} IS NULL) AS {name}") for name in df.columns]
    return df.agg(F.expr("count(*) AS rows_checked"), *null_counts).unpivot(
        "rows_checked", df.columns, "column_name", "null_rows"
    )


def repeated_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate key values, with their row counts as ``copies``."""
    return (
        df.groupBy(*key_columns).agg(F.expr("count(*) AS copies")).filter("copies > 1")
    )


def count_foreign_keys(child_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Count ``child_rows`` per foreign key column (``child_column``) and non-null ``key``."""
    return (
        child_df.unpivot([], list(columns), "child_column", "key")
        .filter("key IS NOT NULL")
        .groupBy("child_column", "key")
        .agg(F.expr("count(*) AS child_rows"))
    )


def get_parent_keys(
    snapshot: Snapshot, references: Mapping[str, StarTable]
) -> DataFrame:
    """Return every parent table ``key`` for each foreign key column (``child_column``)."""
    return union_all(
        snapshot.read(parent).selectExpr(
            f"'{name}' AS child_column", f"{parent.primary_key} AS key"
        )
        for name, parent in references.items()
    )


def find_null_violations(table: StarTable, loaded_df: DataFrame) -> DataFrame:
    """Count not-null violations in ``loaded_df``, reporting null foreign keys as unresolved."""
    rule = F.when(F.col("column_name").isin(*table.references), "unresolved").otherwise(
        "null"
    )
    return count_nulls(loaded_df).select(rule, "column_name", "null_rows")


def _all_foreign_keys_exist(
    child_df: DataFrame, columns: Iterable[str], parent_keys: DataFrame
) -> bool:
    """Return whether every non-null foreign key in ``columns`` exists in ``parent_keys``."""
    child_keys = child_df.unpivot([], list(columns), "child_column", "key")
    child_bits, parent_bits = (
        bitsets.build_bitset(keys, "key", ["child_column"])
        for keys in (child_keys, parent_keys)
    )
    join_keys = ["child_column", bitsets.WORD]
    joined_df = child_bits.join(
        parent_bits.selectExpr(*join_keys, f"{bitsets.BITS} AS known"),
        join_keys,
        "left",
    )
    return joined_df.filter(f"({bitsets.BITS} & ~nvl(known, 0)) != 0").isEmpty()


def find_foreign_key_violations(
    snapshot: Snapshot, table: StarTable, loaded_df: DataFrame, row_count: int = 0
) -> list[DataFrame]:
    """Find orphaned keys in ``loaded_df`` only, so that existing orphans cannot block new data.

    For a large ``row_count``, bitsets are compared first and the anti join runs only if they reveal
    an orphan.
    """
    references = {
        name: parent
        for name, parent in table.references.items()
        if name in loaded_df.columns
    }
    if not references:
        return []
    parent_keys = get_parent_keys(snapshot, references)
    if bitsets.should_use_bitset(row_count) and _all_foreign_keys_exist(
        loaded_df, references, parent_keys
    ):
        return []
    orphans = count_foreign_keys(loaded_df, references).join(
        parent_keys, parent_keys.columns, "left_anti"
    )
    return [orphans.select(F.lit("unknown"), "child_column", "child_rows")]


def find_unique_violations(
    table: StarTable,
    written_df: DataFrame,
    prefilter: Callable[[DataFrame, list[str]], DataFrame] = lambda df, key_columns: df,
) -> DataFrame:
    """Find duplicate keys in ``written_df``, checking only the rows that ``prefilter`` returns."""
    return union_all(
        repeated_keys(prefilter(written_df, key_columns), key_columns).selectExpr(
            "'repeated' AS rule", f"'{', '.join(key_columns)}' AS columns", "copies"
        )
        for key_columns in table.unique_keys.values()
    )


def violations(*check_results: DataFrame) -> list[Violation]:
    """Collect violation totals from check results whose columns follow the ``Violation`` fields."""
    violations_df = union_all(
        df.toDF(*Violation._fields) for df in check_results
    ).filter("rows > 0")
    return [
        Violation(*row)
        for row in violations_df.groupBy("rule", "columns").sum("rows").collect()
    ]


def enforce_constraints(
    table: StarTable, *check_results: DataFrame, known: Sequence[Violation] = ()
) -> None:
    """Raise ConstraintError if ``check_results`` or ``known`` contain any violations."""
    if all_violations := sorted([*known, *violations(*check_results)]):
        raise ConstraintError(table, all_violations)
