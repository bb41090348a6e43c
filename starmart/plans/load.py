"""Load transactions: merge into multiple tables, validate constraints and publish atomically."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable
from concurrent.futures import Future, wait
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.model import StarTable, Table
from starmart.operators import bitsets, constraints
from starmart.operators.concurrency import wait_for_all, run_concurrently, start
from starmart.operators.joins import TableStats, KeySet
from starmart.operators.merge import (
    ChangeSet,
    MergeCounts,
    detect_changes,
    materialize_changes,
)
from starmart.plans.positions import POSITION_TABLES, mark_newer
from starmart.sources.scratch import ScratchDir
from starmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Minimum row count for subpartitioning by month or key range. Smaller tables would get tiny files.
SUBDIVIDE_FROM_ROWS = 2_000_000


def should_subpartition(row_count: int) -> bool:
    """Return whether a table with ``row_count`` rows is large enough to subpartition."""
    return row_count >= SUBDIVIDE_FROM_ROWS


@dataclass(frozen=True)
class UpsertPlan:
    """Changes computed for an upsert but not yet written, with the columns its batch supplied."""

    changes: ChangeSet
    supplied: list[str]
    before: TableStats


class LoadTransaction:
    """Context manager that stages warehouse changes. Nothing is visible until ``publish``.

    ``draft`` exposes the tables with the staged changes, and ``counts`` holds the merge counts per
    table. Merges record the feed position of each dated row. With ``out_of_order``, an older row
    never overwrites a newer one.

    Constraint checks and quarantine writes run in the background, and ``publish`` waits for them.
    """

    def __init__(self, warehouse: Warehouse, out_of_order: bool = False):
        self.warehouse = warehouse
        self.out_of_order = out_of_order
        self.draft = warehouse.begin()
        self.scratch = ScratchDir(warehouse.spark, compact=True)
        self.counts: dict[str, MergeCounts] = {}
        self._pending: list[Future] = []
        self._extents_by_paths: dict[tuple[str, ...], TableStats] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        wait(self._pending)
        self.scratch.remove()

    def extent(self, table: StarTable) -> TableStats:
        """Return the row count and maximum keys saved by the last merge, or else compute them."""
        if saved_stats := self.draft.notes(table):
            return TableStats(**saved_stats)
        if not self.draft.paths(table):
            return TableStats(0, dict.fromkeys(table.numeric_keys, 0))
        cached_stats = self._extents_by_paths.get(tuple(self.draft.paths(table)))
        return cached_stats or TableStats.of(self.draft.read(table), table.numeric_keys)

    def measure(self, tables: Iterable[StarTable]) -> None:
        """Compute and cache missing table statistics in one pass instead of one per table."""
        draft = self.draft
        missing = {t.name: t for t in tables if draft.paths(t) and not draft.notes(t)}
        if not missing:
            return
        key_dfs = {
            name: draft.read(t).select(*t.numeric_keys) for name, t in missing.items()
        }
        for name, stats in TableStats.of_each(key_dfs).items():
            self._extents_by_paths[tuple(draft.paths(missing[name]))] = stats

    def merge(
        self, table: StarTable, source_df: DataFrame, keys: KeySet | None = None
    ) -> ChangeSet:
        """Upsert ``source_df``, which has one row per key, rewriting only the affected folders.

        Pass the source ``keys`` to avoid shuffling a large table for a small batch.
        """
        return self.apply(self.decide(table, source_df, keys))

    def decide(
        self, table: StarTable, source_df: DataFrame, keys: KeySet | None = None
    ) -> UpsertPlan:
        """Plan a ``merge``: materialize the changes and new keys without modifying the draft."""
        draft = self.draft
        stats_before = self.extent(table)

        def prefilter(df: DataFrame) -> DataFrame:
            return keys.narrow(df, stats_before) if keys else df

        if position_table := POSITION_TABLES.get(table):
            positions_df = (
                prefilter(draft.read(position_table))
                if draft.paths(position_table)
                else None
            )
            source_df = mark_newer(source_df, positions_df, self.out_of_order)
        diff_df = detect_changes(
            prefilter(draft.locate(table)), source_df, table, self.out_of_order
        )
        supplied_cols = [
            c for c in table.columns if c == table.primary_key or c in source_df.columns
        ]
        return UpsertPlan(
            materialize_changes(diff_df, table, stats_before, self.scratch),
            supplied_cols,
            stats_before,
        )

    def apply(self, plan: UpsertPlan) -> ChangeSet:
        """Apply a planned ``merge``: write changes to the draft and start the constraint checks."""
        draft = self.draft
        changes = plan.changes
        table = plan.changes.table

        def write_changes() -> None:
            stale_folders = changes.stale_folders
            stats_after = changes.extent
            self.rewrite(
                table,
                stale_folders,
                changes.replaced_keys,
                changes.rows,
                stats_after.rows,
            )
            draft.note(table, asdict(stats_after))

        if changes.positions is not None:
            self.before_publishing(
                partial(draft.append, POSITION_TABLES[table], changes.positions)
            )
        if changes.counts.written or draft.borrows(table):
            write_future = self.before_publishing(write_changes)
            loaded_df = changes.rows.selectExpr(*plan.supplied)
            self.check(
                table, loaded_df, changes.counts.written, plan.before, write_future
            )
            write_future.result()
        self.counts[table.name] = changes.counts
        log.info("%s: %s", table.name, changes.counts)
        return changes

    def rewrite(
        self,
        table: StarTable,
        folders: Collection[int],
        delete_keys: KeySet,
        insert_df: DataFrame,
        row_count: int,
    ) -> None:
        """Delete rows from ``folders`` by key and add new ones to a table of ``row_count`` rows."""
        draft = self.draft
        subpartition = bool(table.subdivision) and should_subpartition(row_count)

        def rebalance(df: DataFrame) -> DataFrame:
            """Rebalance by output partition; otherwise every task writes a file to every folder."""
            if not (
                partition_spec := (
                    table.subdivision if subpartition else table.partitioning
                )
            ):
                return df
            with_folder_df = df.withColumn("folder", F.expr(partition_spec.expression))
            return with_folder_df.hint("rebalance", "folder").drop("folder")

        insert_df = insert_df.select(table.columns)
        if draft.borrows(table):
            df = delete_keys.remove_from(draft.read(table)).unionByName(insert_df)
            draft.replace(table, rebalance(df), subpartition)
        elif stale_paths := draft.paths_of_folders(table, folders):
            df = delete_keys.remove_from(draft.read(table, stale_paths)).unionByName(
                rebalance(insert_df)
            )
            draft.replace_paths(table, stale_paths, df, subpartition)
        else:
            draft.append(table, rebalance(insert_df), subpartition)

    def check(
        self,
        table: StarTable,
        loaded_df: DataFrame,
        row_count: int,
        stats_before: TableStats,
        write_future: Future | None = None,
    ) -> None:
        """Validate constraints on the ``row_count`` rows in ``loaded_df`` before publishing.

        If ``stats_before`` shows a table much larger than the batch, only rows with a loaded key
        are compared. Foreign keys are checked while ``write_future`` is still running. For large
        sets of 64-bit keys, per-key counts are computed only if a bitset detects a duplicate.
        """

        def get_duplicate_candidates(table_df: DataFrame, key: list[str]) -> DataFrame:
            loaded_keys = KeySet(loaded_df.select(key), row_count)
            df = loaded_keys.narrow(table_df, stats_before) if table.grows else table_df
            if (
                bitsets.should_use_bitset(row_count)
                and len(key) == 1
                and key[0] in table.numeric_keys
            ):
                return df.limit(0) if bitsets.has_unique_keys(df, key[0]) else df
            return df

        def check_constraints() -> None:
            null_checks = constraints.find_null_violations(table, loaded_df)
            fk_checks = constraints.find_foreign_key_violations(
                self.draft, table, loaded_df, row_count
            )
            fk_violations = constraints.violations(*fk_checks) if fk_checks else []
            if write_future:
                write_future.result()
            unique_checks = constraints.find_unique_violations(
                table, self.draft.read(table), get_duplicate_candidates
            )
            constraints.enforce_constraints(
                table, null_checks, unique_checks, known=fk_violations
            )

        if row_count:
            self.before_publishing(check_constraints)

    def record(self, table: Table, df: DataFrame) -> None:
        """Append rows to a log table, such as a quarantine table, skipping existing rows."""
        self.before_publishing(partial(self._append_unseen, table, df))

    def _append_unseen(self, table: Table, df: DataFrame) -> None:
        df = df.selectExpr(*table.columns)
        if self.draft.paths(table) and not df.isEmpty():
            df = self.scratch.materialize(df.subtract(self.draft.read(table)))
        if not df.isEmpty():
            self.draft.append(table, df)

    def together(self, *steps: Callable[[], Any]) -> list[Any]:
        """Run steps that write to different tables concurrently and return their results."""
        return run_concurrently(self.warehouse.spark, steps)

    def before_publishing(self, step: Callable[[], Any]) -> Future:
        """Start a background step that must succeed before the load is published."""
        future = start(self.warehouse.spark, step)
        self._pending.append(future)
        return future

    def publish(self) -> None:
        """Wait for pending checks and writes, then publish the staged changes if all succeed."""
        wait_for_all(self._pending)
        self.warehouse.publish(self.draft)
