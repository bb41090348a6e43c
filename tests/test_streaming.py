"""Streaming loads must match batch loads, regardless of arrival order and replays."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from starmart.model import (
    DIM_CUSTOMER,
    DIM_RECOMMENDATIONS,
    FACT_ORDER_LINES,
    ORDER_FEED,
    STAR_TABLES,
    StarTable,
)
from starmart.plans import jobs
from starmart.plans.orders import REJECTED_LINES, load_dimensions, load_orders
from starmart.sources.warehouse import Warehouse
from starmart.streaming import loads, monitors
from starmart.streaming.inbox import LandingZone
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.rows import FEBRUARY, JANUARY, MARCH, create_order_feed_df, line, read_rows


def assert_keys_are_stable(result_df, source: str, table: StarTable) -> None:
    key_columns = [table.primary_key, *table.natural_key]
    existing_keys = {
        tuple(row[name] for name in key_columns) for row in read_rows(source, table)
    }
    result_keys = collect_sorted_rows(result_df, *key_columns)
    assert existing_keys <= set(result_keys)
    assert len({row[0] for row in result_keys}) == len(result_keys)
    assert result_keys[: len(existing_keys)] == sorted(existing_keys)


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_streaming_order_load_matches_batch_load(spark, sources, data):
    fact_df = loads.stream_order_load(spark, sources[data])
    assert_matches_sql(
        fact_df.drop("order_line_key"), "streamed_fact_without_keys", sources[data]
    )
    assert_keys_are_stable(fact_df, sources[data], FACT_ORDER_LINES)


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_streaming_recommendation_load_matches_batch_load(spark, sources, data):
    streamed_df = loads.stream_recommendation_load(spark, sources[data])
    batch_df = jobs.recommendation_batch_load(spark, sources[data])
    columns = streamed_df.columns[1:]
    assert collect_sorted_rows(streamed_df, *columns) == collect_sorted_rows(
        batch_df, *columns
    )
    assert_keys_are_stable(streamed_df, sources[data], DIM_RECOMMENDATIONS)


def test_late_and_replayed_batches_do_not_overwrite_newer_data(spark, warehouse):
    def load_batch(*lines: dict) -> None:
        load_orders(create_order_feed_df(spark, *lines), warehouse, out_of_order=True)

    load_batch(line(1, batch_date=JANUARY))
    initial_paths = [warehouse.paths(table) for table in STAR_TABLES]
    march_lines = [line(1, batch_date=MARCH), line(2, batch_date=MARCH, sales="")]
    load_batch(*march_lines)
    version = warehouse.version
    load_batch(line(1, batch_date=FEBRUARY, sales="99", segment="Corporate"))
    load_batch(*march_lines)

    assert warehouse.version == version
    assert [warehouse.paths(table) for table in STAR_TABLES] == initial_paths
    assert collect_sorted_rows(
        warehouse.read(FACT_ORDER_LINES), "order_line_key", "sales"
    ) == [(1, 10)]
    assert collect_sorted_rows(warehouse.read(DIM_CUSTOMER), "segment") == [
        ("Consumer",)
    ]
    assert warehouse.read(REJECTED_LINES).count() == 1


def test_clone_preserves_source_feed_positions(spark, warehouse):
    load_dimensions(
        create_order_feed_df(spark, line(1, batch_date=MARCH)),
        warehouse,
        [DIM_CUSTOMER],
    )
    clone = warehouse.clone()
    late_lines = [line(1, segment="Corporate"), line(2, customer_id="C-2")]
    load_orders(create_order_feed_df(spark, *late_lines), clone, out_of_order=True)
    assert (
        collect_sorted_rows(clone.read(DIM_CUSTOMER), "segment") == [("Consumer",)] * 2
    )


def test_correction_moves_line_between_daily_totals(spark, warehouse, tmp_path):
    landing_zone = LandingZone(str(tmp_path / "inbox"))

    def process_batch(*lines: dict) -> list[tuple]:
        create_order_feed_df(spark, *lines).write.mode("append").parquet(
            landing_zone.folder
        )
        monitors.follow_daily_region_sales(landing_zone, warehouse).awaitTermination()
        totals_df = Warehouse.open(spark, warehouse.location).read(
            monitors.DAILY_REGION_SALES
        )
        return collect_sorted_rows(
            totals_df, "order_date", "region", "lines", "total_sales"
        )

    assert process_batch(line(1), line(1)) == [(date(2016, 1, 8), "East", 1, 10)]
    corrected_totals = [(date(2016, 1, 9), "West", 1, 4)]
    correction = line(
        1, batch_date=MARCH, order_date="1/9/2016", region="West", sales="4"
    )
    assert process_batch(correction) == corrected_totals
    assert process_batch(line(1, batch_date=FEBRUARY, sales="99")) == corrected_totals


def test_crash_after_publish_does_not_double_count_batch(spark, warehouse, tmp_path):
    def publish_then_crash(*args) -> None:
        monitors.update_feed_lateness(*args)
        raise OSError("lost the cluster")

    landing_zone = LandingZone(str(tmp_path / "inbox"))
    create_order_feed_df(spark, line(1), line(2)).write.parquet(landing_zone.folder)
    failing_query = landing_zone.follow(
        ORDER_FEED, warehouse, monitors.FEED_LATENESS.name, publish_then_crash
    )
    with pytest.raises(Exception, match="lost the cluster"):
        failing_query.awaitTermination()
    create_order_feed_df(spark, line(3)).write.mode("append").parquet(
        landing_zone.folder
    )
    monitors.follow_feed_lateness(landing_zone, warehouse).awaitTermination()

    lateness_df = Warehouse.open(spark, warehouse.location).read(monitors.FEED_LATENESS)
    assert collect_sorted_rows(lateness_df) == [(JANUARY, date(2016, 1, 1), 3, 0, 1454)]


def test_batch_reads_only_history_partitions_for_its_row_id_ranges(spark, warehouse):
    monitors.update_daily_region_sales(
        create_order_feed_df(spark, line(1), line(3 << 20)), warehouse
    )
    (other_partition_path,) = warehouse.paths_by_partition(monitors.COUNTED_LINES)[3]
    # Deliberately corrupt the other partition so the update fails if it opens any of its files.
    for file in Path(other_partition_path.removeprefix("file:")).glob("*.parquet"):
        file.write_bytes(b"not Parquet at all")

    monitors.update_daily_region_sales(
        create_order_feed_df(spark, line(1, batch_date=MARCH, sales="4")), warehouse
    )
    assert collect_sorted_rows(
        warehouse.read(monitors.DAILY_REGION_SALES), "lines", "total_sales"
    ) == [(2, 14)]
