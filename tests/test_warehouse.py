"""Tests for warehouse creation, cloning, publishing and file layout."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from starmart.model import DIM_SHIP_MODE, FACT_ORDER_LINES, STAR_TABLES
from starmart.plans import jobs
from starmart.plans.upkeep import copy_star
from starmart.reports.questions import placed_vs_shipped
from starmart.sources.scratch import ScratchDir, save, get_checkpoint_dir
from starmart.sources.tables import table_path
from starmart.sources.warehouse import ConcurrentLoadError, Warehouse
from tests import rows
from tests.comparing import collect_sorted_rows


def add_ship_mode(warehouse: Warehouse, key: int, name: str):
    txn = warehouse.begin()
    txn.append(
        DIM_SHIP_MODE, rows.create_df(warehouse.spark, DIM_SHIP_MODE, (key, name))
    )
    return txn


def test_new_empty_tables_are_readable_with_schema_and_comments(spark, warehouse):
    reopened = Warehouse.open(spark, warehouse.location)
    reopened.register_views()
    for table in STAR_TABLES:
        assert spark.table(table.name).collect() == []
        assert reopened.description(table) == table.description
        assert [
            tuple(row) for row in spark.sql(f"DESCRIBE {table.name}").collect()
        ] == [
            (field.name, field.dataType.simpleString(), field.metadata["comment"])
            for field in table.fields
        ] + [
            ("order_year", "int", None)
        ] * (
            table is FACT_ORDER_LINES
        )


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_warehouse_create_is_idempotent(spark, sources, tmp_path, data):
    jobs.warehouse_create(spark, sources[data], str(tmp_path))
    inventory_df = jobs.warehouse_create(spark, sources[data], str(tmp_path))

    source_dfs = {
        table: spark.read.parquet(table_path(sources[data], table))
        for table in STAR_TABLES
    }
    row_counts = {table: df.count() for table, df in source_dfs.items()}
    assert collect_sorted_rows(inventory_df) == sorted(
        (
            table.name,
            name,
            position,
            dtype,
            position == 1,
            name in table.natural_key,
            row_counts[table],
        )
        for table, df in source_dfs.items()
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    )
    for table, df in source_dfs.items():
        assert collect_sorted_rows(
            spark.table(table.name).drop("order_year")
        ) == collect_sorted_rows(df)


def test_fact_files_are_partitioned_by_year_and_sorted_by_date(
    spark, sources, tmp_path, like_a_cluster
):
    jobs.fact_clustered_write(spark, sources["small"], str(tmp_path))
    date_ranges = []
    for file in tmp_path.glob("fact_order_lines/*/order_year=*/*.parquet"):
        date_keys = pq.ParquetFile(file).read()["order_date_key"].to_pylist()
        assert date_keys == sorted(date_keys)
        assert {f"order_year={key // 10000}" for key in date_keys} == {file.parent.name}
        date_ranges.append((date_keys[0], date_keys[-1]))
    date_ranges.sort()
    assert len(date_ranges) > 4
    assert all(
        earlier[1] <= later[0] for earlier, later in zip(date_ranges, date_ranges[1:])
    )
    assert (
        spark.read.parquet(str(file)).schema["sales"]
        == FACT_ORDER_LINES.schema["sales"]
    )


def test_transaction_is_not_visible_until_published(spark, warehouse):
    txn = add_ship_mode(warehouse, 1, "Drone")
    assert collect_sorted_rows(txn.read(DIM_SHIP_MODE)) == [(1, "Drone")]
    assert Warehouse.open(spark, warehouse.location).read(DIM_SHIP_MODE).isEmpty()
    warehouse.publish(txn)
    assert collect_sorted_rows(
        Warehouse.open(spark, warehouse.location).read(DIM_SHIP_MODE)
    ) == [(1, "Drone")]


def test_open_reads_latest_version(spark, tmp_path):
    location = str(tmp_path / "as of 12:00" / "star")
    warehouse = Warehouse.create(spark, location)
    for key in range(11):
        warehouse.publish(add_ship_mode(warehouse, key, f"Mode {key}"))
    assert Warehouse.open(spark, location).read(DIM_SHIP_MODE).count() == 11


def test_second_concurrent_load_is_rejected(spark, warehouse):
    concurrent_warehouse = Warehouse.open(spark, warehouse.location)
    conflicting_txn = add_ship_mode(concurrent_warehouse, 1, "Barge")
    warehouse.publish(add_ship_mode(warehouse, 1, "Drone"))
    with pytest.raises(ConcurrentLoadError):
        concurrent_warehouse.publish(conflicting_txn)
    assert collect_sorted_rows(
        Warehouse.open(spark, warehouse.location).read(DIM_SHIP_MODE)
    ) == [(1, "Drone")]


def test_writes_to_clone_do_not_affect_source(spark, warehouse):
    warehouse.publish(add_ship_mode(warehouse, 1, "Drone"))
    clone = warehouse.clone()
    assert collect_sorted_rows(clone.read(DIM_SHIP_MODE)) == [(1, "Drone")]
    txn = clone.begin()
    txn.replace(DIM_SHIP_MODE, rows.create_df(spark, DIM_SHIP_MODE, (2, "Barge")))
    clone.publish(txn)
    assert collect_sorted_rows(clone.read(DIM_SHIP_MODE)) == [(2, "Barge")]
    assert collect_sorted_rows(
        Warehouse.open(spark, warehouse.location).read(DIM_SHIP_MODE)
    ) == [(1, "Drone")]


def test_job_returns_same_result_for_warehouse_and_plain_directory(
    spark, sources, warehouse
):
    copy_star(Warehouse.open(spark, sources["awkward"]), warehouse, [FACT_ORDER_LINES])
    expected = collect_sorted_rows(placed_vs_shipped(spark, sources["awkward"]))
    for location in (warehouse.location, warehouse.clone().location):
        assert collect_sorted_rows(placed_vs_shipped(spark, location)) == expected


def test_non_empty_directory_is_never_overwritten(spark, warehouse, tmp_path):
    (tmp_path / "keep.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        warehouse.clone(str(tmp_path))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        save(spark.range(1), str(tmp_path))
    assert (tmp_path / "keep.txt").read_text() == "kept"


def test_scratch_dir_is_under_checkpoint_dir_and_deletes_only_its_own_files(spark):
    saved_df = save(spark.range(2))
    with ScratchDir(spark) as scratch:
        assert scratch.materialize(spark.range(3)).count() == 3
        assert scratch.path.startswith(get_checkpoint_dir(spark))
    assert not Path(scratch.path.removeprefix("file:")).exists()
    assert saved_df.count() == 2


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work"}, sparkContext=spark_context
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///work"
