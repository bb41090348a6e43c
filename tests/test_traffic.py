"""Tests for job shuffles and outputs when dimensions exceed the auto-broadcast threshold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import model
from starmart.operators import bitsets, joins, lookup, numbering
from starmart.operators.constraints import ConstraintError, Violation
from starmart.operators.dedup import ARRIVAL, arrival_position
from starmart.plans import jobs
from starmart.plans.load import LoadTransaction
from starmart.plans.screening import validate_lines
from starmart.quality.order_feed import fact_change_preview
from starmart.reports.orders import order_summary
from starmart.sources.scratch import ScratchDir
from starmart.sources.tables import create_small_df
from starmart.sources.warehouse import Warehouse
from starmart.streaming.loads import stream_order_load
from tests.comparing import collect_sorted_rows
from tests.rows import (
    JANUARY,
    MARCH,
    make_fact_row,
    create_order_feed_df,
    create_df,
    line,
    write_source,
)
from tests.traffic import get_physical_plan, find_shuffle_inputs

FACT_COLUMNS = (
    "order_line_key",
    "source_row_id",
    "customer_key",
    "product_key",
    "sales",
)
EXPECTED_FACT_ROWS = [(1, 1, 1, 1, 7), (2, 3, 2, 1, 10), (3, 2, 1, 2, 10)]


@pytest.mark.parametrize("broadcast_keys", [1, 100])
def test_held_lines_release_does_not_shuffle_text_columns(
    spark, outgrown_star, written_plans, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    assert (
        collect_sorted_rows(
            jobs.held_lines_release(spark, outgrown_star), *FACT_COLUMNS
        )
        == EXPECTED_FACT_ROWS
    )
    assert not find_shuffle_inputs(written_plans, "sales", "product_name")


def test_key_lookup_is_not_built_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(lookup, "_hash", lambda dimension: F.length("customer_id"))
    customers_df = create_df(spark, model.DIM_CUSTOMER, (1, "C-1"), (None, "C-2"))
    with ScratchDir(spark) as scratch:
        assert lookup.KeyLookup.of(model.DIM_CUSTOMER, customers_df, scratch) is None


def test_large_dense_key_set_filters_table_without_shuffling_it(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 20)
    ids = [-(2**63), 2**63 - 1, None, *range(-200, 200)]
    filter_ids = {-(2**63), 2**63 - 1, *range(-199, 200, 3)}
    df = create_small_df(spark, list(enumerate(ids)), "n int, id bigint")
    key_set = joins.KeySet(
        create_small_df(spark, [(key,) for key in (*filter_ids, None)], "id bigint"),
        200,
    )

    matched_df = key_set.narrow(df, joins.TableStats(10**6, {"id": 199}))
    unmatched_df = key_set.remove_from(df)
    assert collect_sorted_rows(matched_df) == [
        row for row in enumerate(ids) if row[1] in filter_ids
    ]
    assert collect_sorted_rows(unmatched_df) == [
        row for row in enumerate(ids) if row[1] not in filter_ids
    ]
    assert not find_shuffle_inputs(
        [get_physical_plan(matched_df), get_physical_plan(unmatched_df)], "n"
    )


def test_batch_withdrawal_shuffles_only_reduced_lines_and_not_result(
    spark, outgrown_star, written_plans
):
    fact_df = jobs.order_batch_withdrawal(spark, outgrown_star)
    assert collect_sorted_rows(fact_df, *FACT_COLUMNS) == [
        (1, 1, 1, 1, 5),
        *EXPECTED_FACT_ROWS[1:],
    ]
    assert not find_shuffle_inputs(written_plans, "customer_name", "_arrival")
    assert not find_shuffle_inputs([get_physical_plan(fact_df)])


def test_streaming_load_does_not_shuffle_lines_for_dimension_joins(
    spark, outgrown_star, written_plans
):
    fact_df = stream_order_load(spark, outgrown_star)
    assert collect_sorted_rows(
        fact_df, "source_row_id", "customer_id", "product_name", "sales"
    ) == [
        (1, "C-1", "Desk", 7),
        (2, "C-1", "Shelf", 10),
        (3, "C-2", "Desk", 10),
    ]
    assert not find_shuffle_inputs(written_plans, "sales", "product_name")
    assert not find_shuffle_inputs([get_physical_plan(fact_df)])


def test_validation_writes_feed_without_partition_directories(spark, tmp_path):
    lines = validate_lines(
        spark,
        create_order_feed_df(spark, line(1), line(2, sales="")),
        str(tmp_path / "lines"),
    )
    assert (
        collect_sorted_rows(lines.valid, "row_id"),
        collect_sorted_rows(lines.rejected, "row_id"),
    ) == ([(1,)], [(2,)])
    assert not any(path.is_dir() for path in (tmp_path / "lines").iterdir())


def test_bitset_checks_detect_duplicate_and_orphan_keys(
    spark, outgrown_star, monkeypatch
):
    monkeypatch.setattr(bitsets, "PACK_ABOVE_ROWS", 0)
    fact_table = model.FACT_ORDER_LINES
    invalid_df = create_df(
        spark,
        fact_table,
        make_fact_row(2, source_row_id=1),
        make_fact_row(3, customer_key=2),
    )
    with LoadTransaction(Warehouse.open(spark, outgrown_star).clone()) as load:
        stats_before = load.extent(fact_table)
        load.draft.append(fact_table, invalid_df)
        load.check(fact_table, invalid_df, 2, stats_before)
        with pytest.raises(ConstraintError) as exc_info:
            load.publish()
    assert exc_info.value.violations == [
        Violation("repeated", "source_row_id", 2),
        Violation("unknown", "customer_key", 1),
    ]


def test_refresh_does_not_shuffle_line_text_columns(
    spark, outgrown_star, written_plans
):
    overview_df = jobs.warehouse_refresh(spark, outgrown_star)
    assert collect_sorted_rows(overview_df, "products", "lines", "total_sales") == [
        (2, 3, 27)
    ]
    assert not find_shuffle_inputs(written_plans, "sales", "product_name")


@pytest.mark.parametrize(
    "step, entries, moved", [(3, 1, False), (1000, 1, True), (3, 2, True)]
)
def test_row_numbering_avoids_shuffle_for_dense_unique_line_numbers(
    spark, written_plans, monkeypatch, step, entries, moved
):
    monkeypatch.setattr(bitsets, "PACK_ABOVE_ROWS", 0)
    monkeypatch.setattr(numbering, "_ROWS_OF_ONE_RANGE", 0)
    line_numbers = [-(2**63), *range(-90 * step, 90 * step, step), 2**63 - 1]
    files = [(JANUARY, 1), (JANUARY, 2), (MARCH, 1)]
    positions = [
        (*file, line_no, n)
        for file in files
        for line_no in line_numbers
        for n in range(entries)
    ]
    df = create_small_df(
        spark, positions[::-1], "day date, file_id long, line_no long, entry_no long"
    )
    with_arrival_df = df.select("*", arrival_position(*df.columns))
    with ScratchDir(spark) as scratch:
        numbered_df = numbering.number_rows_by_arrival(
            with_arrival_df, len(positions), ARRIVAL, "n", scratch
        )
        assert collect_sorted_rows(numbered_df, "n", *df.columns) == [
            (n, *p) for n, p in enumerate(positions, 1)
        ]
    assert bool(find_shuffle_inputs(written_plans, "line_no")) == moved


def test_restatement_shuffles_only_aggregates(spark, outgrown_star, written_plans):
    restated_df = jobs.sales_restatement(spark, outgrown_star)
    assert collect_sorted_rows(restated_df) == [
        (2016, "East", "Furniture", 10, 0, -3, 20, 27)
    ]
    assert find_shuffle_inputs(written_plans[-1:], "category")
    assert not find_shuffle_inputs(written_plans[-1:], "product_key")


def test_order_summary_does_not_expand_rows(spark, tmp_path):
    fact_rows = [
        make_fact_row(3, order_id="A", product_key=2),
        make_fact_row(2, order_id="A", ship_date_key=20160111),
        make_fact_row(1, order_id="A", customer_key=9),
        make_fact_row(4, order_id=None, product_key=None),
    ]
    summary_df = order_summary(
        spark, write_source(tmp_path, {model.FACT_ORDER_LINES: fact_rows})
    )
    assert "Expand" not in get_physical_plan(summary_df)
    assert summary_df.orderBy("order_id").collect() == [
        (None, 1, 20160108, 20160110, 1, 1, 0, 1, 10, 2),
        ("A", 9, 20160108, 20160111, 2, 3, 2, 3, 30, 6),
    ]


def test_change_preview_does_not_shuffle_feed_per_dimension(spark, outgrown_star):
    preview_df = fact_change_preview(spark, outgrown_star)
    assert not find_shuffle_inputs(
        [get_physical_plan(preview_df)], "new", "product_key"
    )
    assert collect_sorted_rows(preview_df) == [
        (1, "update", "sales", -3),
        (2, "insert", "", 10),
        (3, "insert", "", 10),
    ]
