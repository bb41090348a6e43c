"""Maintenance jobs that change only the physical layout: copying and compacting a star schema."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.model import FACT_ORDER_LINES, STAR_TABLES, StarTable, Table
from starmart.operators.constraints import (
    enforce_constraints,
    find_null_violations,
    find_unique_violations,
)
from starmart.plans.load import LoadTransaction, should_subpartition
from starmart.plans.positions import POSITION_TABLES, get_latest_positions
from starmart.sources import files
from starmart.sources.warehouse import (
    Transaction,
    Snapshot,
    Warehouse,
    cluster_for_write,
)

TARGET_FILE_BYTES = 128 << 20


class CompactionError(RuntimeError):
    """Raised when the rewritten data differs from the original. Nothing is published."""


@dataclass(frozen=True)
class CompactionUnit:
    """Files that are compacted together: one partition, or a whole unpartitioned table."""

    table: Table
    partition: int | None
    paths: list[str]
    file_count: int
    size: int


def copy_star(
    source: Snapshot, warehouse: Warehouse, tables: Sequence[StarTable] = STAR_TABLES
) -> None:
    """Copy rows into the warehouse's storage layout, preserving their keys.

    An empty table receives the source rows as is. For a populated table, rows that already exist
    with the same primary and natural key are skipped. If any other row matches a stored row on only
    one of those keys, or contains a null, ConstraintError is raised and nothing is published.
    """

    def copy_table(load: LoadTransaction, table: StarTable) -> None:
        source_df = source.read(table)
        target_df = warehouse.read(table)
        is_populated = bool(warehouse.paths(table))
        if is_populated:
            join_keys = [table.primary_key, *table.natural_key]
            source_df = load.scratch.materialize(
                source_df.join(target_df, join_keys, "left_anti")
            )
        if not (count := source_df.count()):
            return
        load.draft.append(
            table,
            cluster_for_write(table, source_df),
            should_subpartition(load.extent(table).rows + count),
        )
        if is_populated:
            enforce_constraints(
                table,
                find_null_violations(table, source_df),
                find_unique_violations(table, load.draft.read(table)),
            )

    with LoadTransaction(warehouse) as load:
        load.together(*(partial(copy_table, load, table) for table in tables))
        load.publish()


def units(snapshot: Snapshot, table: Table) -> list[CompactionUnit]:
    """List the compaction units of a table's warehouse-written data, with file counts and sizes."""
    compaction_units = []
    for partition, paths in snapshot.paths_by_partition(table).items():
        file_counts, sizes = zip(
            *(files.measure(snapshot.spark, path) for path in paths)
        )
        compaction_units.append(
            CompactionUnit(table, partition, paths, sum(file_counts), sum(sizes))
        )
    return compaction_units


def compact(
    warehouse: Warehouse,
    years: Collection[int] | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact fragmented data into clustered files of roughly ``file_bytes`` or more.

    Loads never sort a whole table, which keeps their cost proportional to the batch; this periodic
    job does it instead. If given, ``years`` limits which fact partitions are compacted. A unit that
    comes from a single write and is within its target file count is skipped, so a rerun is a no-op.
    Every rewritten unit is verified against the original before anything is published.
    """

    def compact_table(transaction: Transaction, table: Table) -> None:
        if transaction.borrows(table):
            df = transaction.read(table)
            transaction.replace(table, cluster_for_write(table, df))
            _verify_rewrite(df, transaction.paths(table), table)
        partitions = years if table is FACT_ORDER_LINES else None
        while fragmented_units := [
            unit
            for unit in units(transaction, table)
            if (partitions is None or unit.partition in partitions)
            and not _is_compact(unit, file_bytes)
        ]:
            for unit in fragmented_units:
                _compact_unit(transaction, unit, file_bytes)

    with LoadTransaction(warehouse) as load:
        load.together(
            *(partial(compact_table, load.draft, table) for table in warehouse.tables())
        )
        load.publish()


def _target_file_count(unit: CompactionUnit, file_bytes: int) -> int:
    return max(1, -(-unit.size // file_bytes))


def _is_compact(unit: CompactionUnit, file_bytes: int) -> bool:
    write_ids = {path.rpartition("/write=")[2].partition("/")[0] for path in unit.paths}
    return len(write_ids) == 1 and unit.file_count <= _target_file_count(
        unit, file_bytes
    )


def _compact_unit(
    transaction: Transaction, unit: CompactionUnit, file_bytes: int
) -> None:
    table = unit.table
    df = transaction.read(unit.table, unit.paths)
    if table.name in {
        position_table.name for position_table in POSITION_TABLES.values()
    }:
        df = get_latest_positions(df)
    # Sorted rows compress better, so aim below the target file count to stay compact as size drops.
    file_count = max(1, _target_file_count(unit, file_bytes) * 3 // 4)
    sort_keys = list(table.sort_order or table.columns)
    use_subpartitions = False
    if table.subdivision and file_count > 1:
        subpartition_key = F.expr(table.subdivision.expression)
        subpartition_count = df.select(subpartition_key).distinct().count()
        if use_subpartitions := 0 < 2 * subpartition_count <= file_count:
            # Each subpartition boundary can split a file, adding one to the file count.
            file_count = file_count - subpartition_count + 1
            sort_keys = [subpartition_key, *sort_keys]

    previous_paths = set(transaction.paths(table))
    transaction.replace_paths(
        table,
        unit.paths,
        df.repartitionByRange(file_count, *sort_keys),
        use_subpartitions,
    )
    _verify_rewrite(df, sorted(set(transaction.paths(table)) - previous_paths), table)


def _verify_rewrite(expected_df: DataFrame, paths: Sequence[str], table: Table) -> None:
    """Check that the rewritten files have the expected schema, row count and checksum."""

    def summarize(df: DataFrame) -> tuple:
        checksum = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
        return df.dtypes, tuple(df.agg(F.count("*"), checksum).first())

    written_df = (
        expected_df.sparkSession.read.parquet(*paths) if paths else expected_df.limit(0)
    )
    if summarize(written_df) != summarize(expected_df):
        raise CompactionError(
            f"The rewritten files of {table.name} differ from the old ones"
        )
