"""Join-based upserts: change detection and surrogate key assignment for new rows."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.model import StarTable
from starmart.operators.dedup import FIRST_ARRIVAL, VERSION
from starmart.operators.joins import TableStats, KeySet
from starmart.operators.numbering import number_rows_by_arrival
from starmart.sources.scratch import ScratchDir
from starmart.sources.warehouse import FOLDER

ACTION = "_action"
IS_NEWER = "_is_newer"
OLD_PARTITION = "_old_partition"


@dataclass(frozen=True)
class MergeCounts:
    """Counts of the distinct keys submitted to a merge, by outcome."""

    inserted: int = 0
    changed: int = 0
    unchanged: int = 0

    @property
    def written(self) -> int:
        """The number of rows inserted or updated."""
        return self.inserted + self.changed

    @property
    def submitted(self) -> int:
        """The total number of distinct keys, regardless of outcome."""
        return self.written + self.unchanged


@dataclass(frozen=True)
class ChangeSet:
    """The inserted and updated ``rows`` of a table, with the associated merge metadata.

    ``stale_folders`` contain the old versions of updated rows, ``positions`` are the feed positions
    to record, if any, and ``extent`` holds the post-merge table statistics. ``keys`` holds the
    primary and match key of every submitted row, including unchanged ones.
    """

    table: StarTable
    rows: DataFrame
    counts: MergeCounts
    stale_folders: set[int]
    positions: DataFrame | None
    extent: TableStats
    keys: DataFrame

    @property
    def inserted_rows(self) -> DataFrame:
        """The inserted rows, with their assigned keys."""
        return self.rows.filter(f"{ACTION} = 'inserted'")

    @property
    def replaced_keys(self) -> KeySet:
        """The primary keys of the stored rows that the merge replaces."""
        changed_df = self.rows.filter(f"{ACTION} = 'changed'")
        return KeySet(changed_df.select(self.table.primary_key), self.counts.changed)


def detect_changes(
    stored: DataFrame, incoming: DataFrame, table: StarTable, out_of_order: bool = False
) -> DataFrame:
    """Label each incoming row 'inserted', 'changed' or 'unchanged', and attach its existing key.

    ``incoming`` must have one row per match key. If it lacks some of the table's attributes, the
    merge is update-only: those attributes keep their stored values, and unmatched rows are dropped.

    A row is updated only if a value differs. With ``out_of_order`` it must also be flagged
    ``IS_NEWER``, so that late or replayed records cannot overwrite newer data.
    """
    key = table.primary_key
    partitioning = table.partitioning
    update_cols = [name for name in table.attributes if name in incoming.columns]
    is_changed = " OR ".join(
        f"new.{name} IS DISTINCT FROM old.{name}" for name in update_cols
    )
    if not table.overwrites:
        is_changed = "false"
    elif out_of_order:
        is_changed = f"{IS_NEWER} AND ({is_changed})"

    join_condition = F.expr(
        " AND ".join(f"new.{name} = old.{name}" for name in table.match_key)
    )
    join_type = "left" if update_cols == table.attributes else "inner"
    return (
        incoming.alias("new")
        .join(stored.alias("old"), join_condition, join_type)
        .selectExpr(
            *(
                f"{'new' if name in incoming.columns else 'old'}.{name}"
                for name in table.columns
            ),
            *([VERSION, IS_NEWER] if table.overwrites else [f"false AS {IS_NEWER}"]),
            *([FIRST_ARRIVAL] if table.generated_key else []),
            FOLDER,
            f"int({f'old.{partitioning.column}' if partitioning else 'NULL'}) AS {OLD_PARTITION}",
            f"CASE WHEN old.{key} IS NULL THEN 'inserted' WHEN {is_changed} THEN 'changed'"
            f" ELSE 'unchanged' END AS {ACTION}",
        )
    )


def materialize_changes(
    changes_df: DataFrame, table: StarTable, old_stats: TableStats, scratch: ScratchDir
) -> ChangeSet:
    """Materialize the output of ``detect_changes``, count the actions and assign keys to new rows.

    New surrogate keys continue from the current maximum, without gaps, in order of first arrival.
    Only the inserted rows are ranked.
    """
    key = table.primary_key
    staged = scratch.materialize(changes_df)
    agg_exprs = ["count(*) AS rows", f"any({IS_NEWER}) AS is_newer"]
    agg_exprs += [f"max({name}) AS {name}" for name in old_stats.highest]
    summary = staged.groupBy(ACTION, FOLDER).agg(*map(F.expr, agg_exprs)).collect()
    counts = MergeCounts(
        **sum((Counter({row[ACTION]: row.rows}) for row in summary), Counter())
    )
    max_values = {
        name: max([old_max, *(row[name] for row in summary if row[name] is not None)])
        for name, old_max in old_stats.highest.items()
    }

    upserts = staged.filter(f"{ACTION} != 'unchanged'")
    if table.generated_key and counts.inserted:
        inserts = staged.filter(f"{ACTION} = 'inserted'")
        numbered = number_rows_by_arrival(
            inserts, counts.inserted, FIRST_ARRIVAL, key, scratch
        )
        keyed_inserts = numbered.withColumn(key, F.col(key) + old_stats.highest[key])
        upserts = staged.filter(f"{ACTION} = 'changed'").unionByName(keyed_inserts)
        max_values[key] = old_stats.highest[key] + counts.inserted

    positions = (
        staged.filter(IS_NEWER) if any(row.is_newer for row in summary) else None
    )
    stale_folders = {row[FOLDER] for row in summary if row[ACTION] == "changed"}
    new_stats = TableStats(old_stats.rows + counts.inserted, max_values)
    keys = (
        staged.filter(f"{ACTION} = 'unchanged'")
        .unionByName(upserts)
        .select(key, *table.match_key)
    )
    return ChangeSet(table, upserts, counts, stale_folders, positions, new_stats, keys)
