"""Warehouse storage: Parquet directories plus a versioned manifest that lists the active ones.

Parquet has no transactions, and Spark cannot overwrite files that it is reading. A load therefore
only adds directories, then commits by publishing a new manifest that references them::

    <location>/_manifests/000000000002.json
    <location>/dim_customer/write=<id>/...
    <location>/fact_order_lines/write=<id>/order_year=2016/...
    <location>/fact_order_lines/write=<id>/order_year=2017/order_month=3/...

Loads are atomic for readers, and a failed load needs no rollback.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.model import INT, STAR_TABLES, TEXT, Partitioning, Table, column
from starmart.sources import files
from starmart.sources.scratch import COMPRESSION_OPTIONS, resolve_output_dir
from starmart.sources.tables import create_small_df, table_path

# Metadata column holding the CRC32 of the relative directory that a row is stored in.
FOLDER = "_folder"

_MANIFESTS = "_manifests"


class ConcurrentLoadError(RuntimeError):
    """A concurrent load committed first. This load changed nothing and should be retried."""


@dataclass(frozen=True)
class _ManifestEntry:
    """A table's active directories: relative to its root, or absolute if external (``borrowed``).

    ``notes`` caches statistics about the current rows, such as the maximum key. A write clears it.
    """

    description: str
    schema: dict[str, Any]
    folders: list[str]
    borrowed: bool
    partitioning: dict[str, str] | None = None
    notes: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def of(
        cls, table: Table, folders: list[str], borrowed: bool = False
    ) -> _ManifestEntry:
        spec = table.partitioning and asdict(table.partitioning)
        return cls(table.description, table.schema.jsonValue(), folders, borrowed, spec)

    def as_table(self, name: str) -> Table:
        spec = self.partitioning and Partitioning(**self.partitioning)
        return Table(
            name, self.description, tuple(StructType.fromJson(self.schema)), spec
        )


@dataclass(eq=False)
class Snapshot:
    """A readable snapshot of all tables. ``progress`` holds the checkpoints loads resume from."""

    spark: SparkSession
    location: str
    version: int
    entries: dict[str, _ManifestEntry]
    progress: dict[str, Any]

    def read(self, table: Table, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the table's declared columns, optionally from ``paths`` only; empty if unwritten."""
        paths = self.paths(table) if paths is None else paths
        if not paths:
            return create_small_df(self.spark, [], table.schema)
        df = self.spark.read.schema(table.schema).parquet(*paths)
        return df.select(table.columns) if table.partitioning else df

    def scan(self, table: Table) -> DataFrame:
        """Like ``read``, but include the partition column to allow partition pruning."""
        return (
            self.locate(table).drop(FOLDER) if table.partitioning else self.read(table)
        )

    def locate(self, table: Table) -> DataFrame:
        """Like ``scan``, but include the ``FOLDER`` column, which is null for external tables."""
        specs = [table.partitioning] if table.partitioning else []
        if self.borrows(table) or not self.paths(table):
            partition_exprs = (f"{spec.expression} AS {spec.column}" for spec in specs)
            return self.read(table).selectExpr(
                "*", *partition_exprs, f"bigint(NULL) AS {FOLDER}"
            )

        def scan(levels: tuple[str, ...], paths: list[str]) -> DataFrame:
            partition_fields = (
                column(name, TEXT if name == "write" else INT) for name in levels
            )
            reader = self.spark.read.schema(
                StructType([*table.fields, *partition_fields])
            )
            folder = " || '/' || ".join(f"'{name}=' || {name}" for name in levels)
            exprs = (
                *table.columns,
                *(spec.column for spec in specs),
                f"crc32({folder}) AS {FOLDER}",
            )
            return (
                reader.option("basePath", self._root(table))
                .parquet(*paths)
                .selectExpr(*exprs)
            )

        # Spark cannot read directories with and without subpartitions in a single scan.
        by_levels = defaultdict(list)
        for folder, path in zip(self._entry(table).folders, self.paths(table)):
            by_levels[tuple(_parse_partition_values(folder))].append(path)
        return reduce(
            lambda acc, df: acc.union(df), map(scan, by_levels, by_levels.values())
        )

    def paths(self, table: Table) -> list[str]:
        """Return the table's active data paths."""
        folders = self._entry(table).folders
        if self.borrows(table):
            return folders
        return [f"{self._root(table)}/{folder}" for folder in folders]

    def paths_by_partition(self, table: Table) -> dict[int | None, list[str]]:
        """Group the paths this warehouse wrote for the table by partition value, if it has one."""
        partition_paths = defaultdict(list)
        for folder, path in zip(self._entry(table).folders, self.paths(table)):
            partition = table.partitioning and int(
                _parse_partition_values(folder)[table.partitioning.column]
            )
            partition_paths[partition].append(path)
        return dict(partition_paths)

    def paths_of_folders(self, table: Table, checksums: Collection[int]) -> list[str]:
        """Return the paths that match the given ``FOLDER`` checksums."""
        folder_paths = zip(self._entry(table).folders, self.paths(table))
        return [
            path for folder, path in folder_paths if crc32(folder.encode()) in checksums
        ]

    def size(self, table: Table) -> int:
        """Return the total size of the table's active files in bytes."""
        return sum(files.measure(self.spark, path)[1] for path in self.paths(table))

    def notes(self, table: Table) -> dict[str, Any]:
        """Return the cached statistics for the table's current rows."""
        return self._entry(table).notes

    def borrows(self, table: Table) -> bool:
        """Return whether the table is external, i.e. still read from the clone source's files."""
        return self._entry(table).borrowed

    def description(self, table: Table) -> str:
        """Return the description stored with the table."""
        return self._entry(table).description

    def tables(self) -> list[Table]:
        """Return the star schema tables, plus any quarantine and monitor tables added by loads."""
        manifest_tables = {
            name: entry.as_table(name) for name, entry in self.entries.items()
        }
        return list(
            (manifest_tables | {table.name: table for table in STAR_TABLES}).values()
        )

    def register_views(self) -> None:
        """Register the current state of each table as a temporary view for ``spark.sql``.

        The fact view also exposes ``order_year`` to allow partition pruning.
        """
        for table in self.tables():
            self.scan(table).createOrReplaceTempView(table.name)

    def _entry(self, table: Table) -> _ManifestEntry:
        return self.entries.get(table.name) or _ManifestEntry.of(table, [])

    def _root(self, table: Table) -> str:
        return f"{self.location}/{table.name}"


class Warehouse(Snapshot):
    """The committed state of a warehouse location. Only one load may modify it at a time."""

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Warehouse:
        """Open a warehouse, or a plain directory with one ``<table name>.parquet`` per table."""
        if not files.exists(spark, location):
            raise FileNotFoundError(f"There is no warehouse at {location}")
        return cls._at(spark, location)

    @classmethod
    def _at(cls, spark: SparkSession, location: str) -> Warehouse:
        location = files.qualify_path(spark, location)
        names = files.list_names(spark, f"{location}/{_MANIFESTS}")
        latest = max((name for name in names if name.endswith(".json")), default=None)
        if latest is None:
            entries = {
                table.name: _ManifestEntry.of(
                    table, [table_path(location, table)], borrowed=True
                )
                for table in STAR_TABLES
            }
            return cls(spark, location, 0, entries, {})
        manifest = json.loads(
            files.read_text(spark, f"{location}/{_MANIFESTS}/{latest}")
        )
        entries = {
            name: _ManifestEntry(**entry) for name, entry in manifest["tables"].items()
        }
        return cls(spark, location, manifest["version"], entries, manifest["progress"])

    @classmethod
    def create(cls, spark: SparkSession, location: str) -> Warehouse:
        """Create any missing star schema tables as empty tables, preserving existing data."""
        warehouse = cls._at(spark, location)
        if warehouse.version == 0:
            root = warehouse.location
            existing = {f"{root}/{name}" for name in files.list_names(spark, root)}
            missing = [
                table
                for table in STAR_TABLES
                if table_path(root, table) not in existing
            ]
            empty_entries = {
                table.name: _ManifestEntry.of(table, []) for table in missing
            }
            warehouse._publish({**warehouse.entries, **empty_entries}, {})
        return warehouse

    def clone(self, target: str | None = None) -> Warehouse:
        """Create a shallow clone of the star schema, for loads that must not modify this warehouse.

        The clone is copy-on-write: each table is read in place until a load first writes it.
        Auxiliary tables prefixed with a star table's name, such as its feed offsets, are included.
        """
        location = files.qualify_path(
            self.spark, resolve_output_dir(self.spark, target)
        )
        if files.list_names(self.spark, location):
            raise FileExistsError(f"{location} is not empty")
        clone = Warehouse(self.spark, location, 0, {}, {})
        star_table_names = tuple(table.name for table in STAR_TABLES)
        entries = {
            table.name: _ManifestEntry.of(table, self.paths(table), borrowed=True)
            for table in self.tables()
            if table.name.startswith(star_table_names)
        }
        clone._publish(entries, {})
        return clone

    def retired_paths(self) -> list[str]:
        """Return the unreferenced directories left by overwrites and failed loads.

        The library never deletes them: a running load, an older reader or a clone may need them.
        """

        def find_orphans(parent: str, active_paths: list[str]) -> list[str]:
            orphans = []
            for path in (
                f"{parent}/{name}" for name in _list_partition_dirs(self.spark, parent)
            ):
                if subpaths := [
                    active for active in active_paths if active.startswith(f"{path}/")
                ]:
                    orphans += find_orphans(path, subpaths)
                elif path not in active_paths:
                    orphans.append(path)
            return orphans

        return sum(
            (find_orphans(self._root(t), self.paths(t)) for t in self.tables()), []
        )

    def begin(self) -> Transaction:
        """Begin a transaction whose changes stay invisible until it is passed to ``publish``."""
        return Transaction(
            self.spark,
            self.location,
            self.version,
            dict(self.entries),
            dict(self.progress),
        )

    def publish(self, txn: Transaction) -> None:
        """Commit a transaction atomically."""
        if txn.version != self.version:
            raise ConcurrentLoadError(
                f"{self.location} changed since version {txn.version}"
            )
        if (txn.entries, txn.progress) != (self.entries, self.progress):
            self._publish(dict(txn.entries), dict(txn.progress))
            txn.version = self.version

    def _publish(
        self, entries: dict[str, _ManifestEntry], progress: dict[str, Any]
    ) -> None:
        version = self.version + 1
        tables = {name: asdict(entry) for name, entry in entries.items()}
        payload = json.dumps(
            {"version": version, "progress": progress, "tables": tables}, indent=1
        )
        try:
            manifest_path = f"{self.location}/{_MANIFESTS}/{version:012}.json"
            files.create_file(self.spark, manifest_path, payload.encode())
        except FileExistsError as error:
            raise ConcurrentLoadError(
                f"{self.location} has a version {version} now"
            ) from error
        self.version, self.entries, self.progress = version, entries, progress


class Transaction(Snapshot):
    """A set of uncommitted changes. Reads through the transaction see its own writes."""

    def append(self, table: Table, df: DataFrame, subpartition: bool = False) -> None:
        """Append rows to a table, also partitioning by its ``subdivision`` if ``subpartition``.

        An external table is copied into the warehouse together with the new rows.
        """
        if self.borrows(table):
            self.replace(
                table, self.read(table).union(df.select(table.columns)), subpartition
            )
        else:
            self.replace_paths(table, (), df, subpartition)

    def replace(self, table: Table, df: DataFrame, subpartition: bool = False) -> None:
        """Overwrite the entire table with ``df``."""
        self.entries[table.name] = _ManifestEntry.of(
            table, self._write(table, df, subpartition)
        )

    def replace_paths(
        self,
        table: Table,
        drop_paths: Collection[str],
        df: DataFrame,
        subpartition: bool = False,
    ) -> None:
        """Drop the given paths from the table and append ``df``, which may span any partitions."""
        if self.borrows(table):
            raise ValueError(
                f"{table.name} is borrowed and can only be replaced as a whole"
            )
        folder_paths = zip(self._entry(table).folders, self.paths(table))
        retained = [folder for folder, path in folder_paths if path not in drop_paths]
        self.entries[table.name] = _ManifestEntry.of(
            table, retained + self._write(table, df, subpartition)
        )

    def note(self, table: Table, stats: dict[str, Any]) -> None:
        """Cache statistics about the table's rows until its next write."""
        self.entries[table.name] = replace(self._entry(table), notes=stats)

    def _write(self, table: Table, df: DataFrame, subpartition: bool) -> list[str]:
        """Write files in the table's sort order without a shuffle; return the new directories."""
        specs = filter(
            None, [table.partitioning, table.subdivision if subpartition else None]
        )
        levels = {spec.column: F.expr(spec.expression) for spec in specs}
        df = df.select(table.columns).withColumns(levels)
        sort_cols = [*levels, *table.sort_order]
        options = {
            f"parquet.bloom.filter.enabled#{name}": True
            for name in table.lookup_columns
        }
        options["parquet.bloom.filter.adaptive.enabled"] = True

        root, folders = self._root(table), [f"write=w{uuid.uuid4().hex}"]
        writer = (
            df.sortWithinPartitions(*sort_cols) if sort_cols else df
        ).write.options(**options)
        writer.options(**COMPRESSION_OPTIONS).partitionBy(*levels).parquet(
            f"{root}/{folders[0]}"
        )
        for _ in levels:
            listings = (
                (path, _list_partition_dirs(self.spark, f"{root}/{path}"))
                for path in folders
            )
            folders = [
                f"{parent}/{name}" for parent, names in listings for name in names
            ]
        return folders


def _parse_partition_values(folder: str) -> dict[str, str]:
    return dict(segment.split("=") for segment in folder.split("/"))


def _list_partition_dirs(spark: SparkSession, path: str) -> list[str]:
    """List the ``name=value`` partition directories under a path, excluding marker files."""
    return [name for name in files.list_names(spark, path) if "=" in name]


def cluster_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Repartition so that each output file is well sized and covers a narrow sort key range.

    Filters on the leading sort column can then skip files using min/max statistics. The sort key
    ends with a unique column, which spreads a skewed value across as many files as needed.
    """
    if table.sort_order:
        return df.repartitionByRange(*table.sort_order)
    return df.hint("rebalance")
