"""Compaction must change only the file layout, without affecting readers or later loads."""

from __future__ import annotations

import shutil
from collections.abc import Iterable
from pathlib import Path

import pytest

from starmart.model import DIM_CUSTOMER, FACT_ORDER_LINES, STAR_TABLES
from starmart.operators.constraints import ConstraintError
from starmart.plans.jobs import warehouse_compaction
from starmart.plans.orders import REJECTED_LINES, load_orders
from starmart.plans.upkeep import CompactionError, compact, copy_star, units
from starmart.sources.warehouse import Transaction, Warehouse
from tests.comparing import connect_duckdb, sort_rows, collect_sorted_rows
from tests.rows import (
    FEBRUARY,
    MARCH,
    make_fact_row,
    create_order_feed_df,
    create_df,
    in_year,
    line,
    write_source,
)


def list_parquet_files(directories: Iterable[str]) -> set[Path]:
    local_dirs = [Path(directory.removeprefix("file:")) for directory in directories]
    return {file for directory in local_dirs for file in directory.rglob("*.parquet")}


def test_compaction_merges_fragmented_partitions_and_preserves_rows_and_versions(
    spark, warehouse
):
    def load_batch(*lines: dict) -> None:
        load_orders(create_order_feed_df(spark, *lines), warehouse, out_of_order=True)

    load_batch(in_year(1, 2015), in_year(2, 2016, batch_date=MARCH), line(8, sales=""))
    load_batch(in_year(3, 2016, customer_id="C-2"), line(9, sales=""))
    tables = [*STAR_TABLES, REJECTED_LINES]
    rows_before = {
        table: collect_sorted_rows(warehouse.read(table)) for table in tables
    }
    paths_before = {
        path for table in warehouse.tables() for path in warehouse.paths(table)
    }
    compact(warehouse)

    retained_paths = {
        path for table in warehouse.tables() for path in warehouse.paths(table)
    } & paths_before
    assert sorted(path[-4:] for path in warehouse.paths(FACT_ORDER_LINES)) == [
        "2015",
        "2016",
    ]
    assert (
        len(warehouse.paths(DIM_CUSTOMER)) == len(warehouse.paths(REJECTED_LINES)) == 1
    )
    assert [path[-4:] for path in retained_paths if "order_year" in path] == ["2015"]
    assert (
        list_parquet_files(warehouse.retired_paths())
        == list_parquet_files(paths_before - retained_paths)
        != set()
    )

    for path in warehouse.retired_paths():
        shutil.rmtree(path.removeprefix("file:"))
    version = warehouse.version
    compact(warehouse)
    load_batch(in_year(2, 2016, batch_date=FEBRUARY, sales="99"))
    assert warehouse.version == version
    assert {
        table: collect_sorted_rows(warehouse.read(table)) for table in tables
    } == rows_before


def test_compaction_makes_clone_independent_of_source(spark, tmp_path):
    source = write_source(
        tmp_path / "source", {FACT_ORDER_LINES: [make_fact_row(1), make_fact_row(2)]}
    )
    clone = Warehouse.open(spark, source).clone(str(tmp_path / "clone"))
    rows_before = collect_sorted_rows(clone.read(FACT_ORDER_LINES))
    compact(clone)
    assert not any(clone.borrows(table) for table in STAR_TABLES)
    assert collect_sorted_rows(clone.read(FACT_ORDER_LINES)) == rows_before


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_compaction_leaves_one_file_per_unit_and_preserves_aggregates(
    spark, sources, data
):
    expected = []
    for table in STAR_TABLES:
        key = table.primary_key
        is_fact = table is FACT_ORDER_LINES
        year_expr = (
            "floor(order_date_key / 10000)::INTEGER" if is_fact else "NULL::INTEGER"
        )
        sum_exprs = "sum(sales), sum(profit)" if is_fact else "NULL, NULL"
        agg_exprs = f"count(*), min({key}), max({key}), sum({key}), {sum_exprs}, 1"
        query = f"SELECT '{table.name}', {year_expr}, {agg_exprs} FROM {table.name} GROUP BY 2"
        expected += connect_duckdb(sources[data]).sql(query).fetchall()

    report_df = warehouse_compaction(spark, sources[data], loads=3)
    assert collect_sorted_rows(report_df.drop("files_before")) == sort_rows(expected)
    assert report_df.filter("files_before > 1").isEmpty() == (data == "empty")


def test_large_year_partition_is_compacted_by_month_into_target_size_files(
    spark, sources, warehouse
):
    fact_df = (
        Warehouse.open(spark, sources["large"])
        .scan(FACT_ORDER_LINES)
        .filter("order_year = 2016")
    )
    txn = warehouse.begin()
    for remainder in range(2):
        txn.append(
            FACT_ORDER_LINES, fact_df.filter(f"order_line_key % 2 = {remainder}")
        )
    warehouse.publish(txn)
    target_file_bytes = units(warehouse, FACT_ORDER_LINES)[0].size // 33
    compact(warehouse, file_bytes=target_file_bytes)

    (year_partition,), version = units(warehouse, FACT_ORDER_LINES), warehouse.version
    assert len(year_partition.paths) == 12 and year_partition.file_count <= 34
    compact(warehouse, file_bytes=target_file_bytes)
    assert warehouse.version == version


def test_compaction_publishes_nothing_on_row_loss(spark, warehouse, monkeypatch):
    txn = warehouse.begin()
    original_replace_paths = Transaction.replace_paths
    for key in (1, 2):
        txn.append(
            FACT_ORDER_LINES, create_df(spark, FACT_ORDER_LINES, make_fact_row(key))
        )
    warehouse.publish(txn)

    def replace_paths_with_row_loss(self, table, dropped, rows, subdivide) -> None:
        original_replace_paths(self, table, dropped, rows.limit(1), subdivide)

    monkeypatch.setattr(Transaction, "replace_paths", replace_paths_with_row_loss)
    with pytest.raises(CompactionError):
        compact(warehouse)
    assert Warehouse.open(spark, warehouse.location).read(FACT_ORDER_LINES).count() == 2


@pytest.mark.parametrize("rival", [(1, "C-2"), (2, "C-1")])
def test_copy_publishes_nothing_on_key_conflict(spark, warehouse, tmp_path, rival):
    def create_source_warehouse(name: str, *keys: tuple) -> Warehouse:
        customers = [(*key, "Ada Quill", "Consumer") for key in keys]
        return Warehouse.open(
            spark, write_source(tmp_path / name, {DIM_CUSTOMER: customers})
        )

    copy_star(create_source_warehouse("first", (1, "C-1")), warehouse, [DIM_CUSTOMER])
    with pytest.raises(ConstraintError, match="repeated"):
        copy_star(
            create_source_warehouse("second", rival, (3, "C-3")),
            warehouse,
            [DIM_CUSTOMER],
        )
    published_df = Warehouse.open(spark, warehouse.location).read(DIM_CUSTOMER)
    assert collect_sorted_rows(published_df, "customer_key", "customer_id") == [
        (1, "C-1")
    ]
