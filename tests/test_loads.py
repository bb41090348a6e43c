"""Test which rows each load writes, preserves and rejects, using small inputs."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import model
from starmart.model import (
    DIM_CUSTOMER,
    DIM_RECOMMENDATIONS,
    FACT_ORDER_LINES,
    ORDER_TABLES,
)
from starmart.operators import joins, numbering
from starmart.operators.constraints import ConstraintError, Violation
from starmart.operators.merge import MergeCounts
from starmart.plans import facts, jobs, orders, strict, withdrawal
from starmart.plans.load import LoadTransaction
from starmart.plans.recommendations import REJECTED_ENTRIES, load_recommendations
from starmart.plans.refresh import refresh
from starmart.plans.screening import order_feed_quarantine, parse_lines
from starmart.plans.upkeep import copy_star
from starmart.quality import star as audits
from starmart.sources.tables import read_table
from starmart.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.rows import (
    FEBRUARY,
    JANUARY,
    MARCH,
    to_csv_bytes,
    entry,
    make_fact_row,
    create_order_feed_df,
    in_year,
    line,
    note,
    notes,
    write_source,
)


def collect_order_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    current = Warehouse.open(warehouse.spark, warehouse.location)
    return {
        table.name: collect_sorted_rows(current.read(table)) for table in ORDER_TABLES
    }


def get_partition_dirs_by_year(warehouse: Warehouse) -> dict[int, set[str]]:
    dirs_by_year = {}
    for path in warehouse.paths(FACT_ORDER_LINES):
        dirs_by_year.setdefault(int(path.rpartition("=")[2]), set()).add(path)
    return dirs_by_year


def test_columns_are_parsed_independently(spark):
    feed_df = create_order_feed_df(
        spark,
        line(1, order_date="01/08/2016", sales="-1.00005", quantity="-2.9"),
        line(2, order_date="2/30/2016", sales="99999999.99995", quantity="32767.9"),
        line(3, order_date="1/1/1900", sales="1e3", quantity="32768"),
    )
    parsed_df = parse_lines(feed_df)
    assert collect_sorted_rows(
        parsed_df, "row_id", "order_date", "days_to_ship", "sales", "quantity"
    ) == [
        (1, date(2016, 1, 8), 2, Decimal("-1.0001"), -2),
        (2, None, None, None, 32767),
        (3, date(1900, 1, 1), None, None, None),
    ]


def test_quarantine_parses_valid_lines_and_keeps_raw_rejected_values(spark, tmp_path):
    lines = [line(1), line(2, sales="$4"), line(3, sales="$4", city="")]
    source = write_source(tmp_path / "source", {model.ORDER_FEED: lines})
    order_feed_quarantine(spark, source, str(tmp_path / "out"))
    valid_df = spark.read.parquet(f"{tmp_path}/out/status=valid")
    rejected_df = spark.read.parquet(f"{tmp_path}/out/status=rejected")
    assert collect_sorted_rows(valid_df, "row_id", "order_date", "sales") == [
        (1, date(2016, 1, 8), 10)
    ]
    assert collect_sorted_rows(
        rejected_df, "row_id", "sales_text", "reason", "column_name"
    ) == [
        (2, "$4", "bad_number", "sales"),
        (3, "$4", "missing", "city"),
    ]


def test_dimension_upsert_keeps_first_line_per_batch_and_later_batches_overwrite(
    spark, warehouse
):
    def collect_customers() -> list[tuple]:
        return collect_sorted_rows(
            warehouse.read(DIM_CUSTOMER), "customer_key", "customer_id", "segment"
        )

    first_df = create_order_feed_df(
        spark, line(7, customer_id="Z"), line(3, segment="A"), line(5, segment="B")
    )
    orders.load_orders(first_df, warehouse)
    assert collect_customers() == [(1, "Z", "Consumer"), (2, "C-1", "A")]

    second_df = create_order_feed_df(
        spark, line(3, segment="C", sales="1"), line(3, sales="2"), line(5), line(1)
    )
    report = orders.load_orders(second_df, warehouse)
    assert collect_customers() == [(1, "Z", "Consumer"), (2, "C-1", "C")]
    assert report.tables[FACT_ORDER_LINES.name] == MergeCounts(
        inserted=1, changed=1, unchanged=1
    )
    fact_rows = collect_sorted_rows(
        warehouse.read(FACT_ORDER_LINES), "order_line_key", "source_row_id", "sales"
    )
    assert fact_rows == [(1, 7, 10), (2, 3, 2), (3, 5, 10), (4, 1, 10)]


def test_incremental_load_without_broadcasts_matches_single_load(
    spark, sources, warehouse, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(numbering, "_ROWS_OF_ONE_RANGE", 0)
    monkeypatch.setattr("starmart.plans.load.SUBDIVIDE_FROM_ROWS", 0)
    source = sources["awkward"]
    copy_star(Warehouse.open(spark, source), warehouse)
    is_early = F.col("batch_date") <= FEBRUARY
    for batch_filter in (is_early, ~is_early):
        orders.load_orders(
            read_table(spark, source, model.ORDER_FEED).filter(batch_filter), warehouse
        )
    assert_matches_sql(warehouse.read(FACT_ORDER_LINES), "order_batch_load", source)
    assert_matches_sql(warehouse.read(model.DIM_PRODUCT), "dim_product_upsert", source)


def test_unresolved_foreign_key_fails_load_and_reports_row_count(spark, warehouse):
    with LoadTransaction(warehouse) as load:
        validated = orders.validate_feed(
            load, create_order_feed_df(spark, line(1), line(2))
        )
        orders.merge_dimensions(load, validated.valid, 2, model.KEYED_DIMENSIONS[1:])
        orders.merge_fact(
            load,
            orders.with_dimension_keys(validated.valid, load.draft),
            validated.row_ids,
        )
        with pytest.raises(
            ConstraintError, match="2 rows with unresolved customer_key"
        ) as exc_info:
            load.publish()
    assert Violation("unknown", "ship_date_key", 2) in exc_info.value.violations
    assert not any(collect_order_tables(warehouse).values())


def test_duplicate_natural_key_raises_constraint_error(spark, tmp_path):
    duplicates = [
        (1, "C-1", "Ada Quill", "Consumer"),
        (2, "C-1", "Ada Quill", "Corporate"),
    ]
    source = write_source(
        tmp_path, {DIM_CUSTOMER: duplicates, model.ORDER_FEED: [line(1)]}
    )
    with pytest.raises(ConstraintError, match="2 rows with repeated customer_id"):
        jobs.dim_customer_upsert(spark, source)


def test_audits_detect_nulls_and_duplicate_keys(spark, tmp_path):
    fact_rows = [
        make_fact_row(1),
        make_fact_row(1, source_row_id=2, order_id=None),
        make_fact_row(1, source_row_id=2),
    ]
    source = write_source(tmp_path, {FACT_ORDER_LINES: fact_rows})
    null_checks_df = audits.not_null_check(spark, source)
    unique_checks_df = audits.unique_key_check(spark, source)
    assert (null_checks_df.count(), unique_checks_df.count()) == (49, 14)
    assert collect_sorted_rows(null_checks_df.filter("NOT passed")) == [
        ("fact_order_lines", "order_id", 3, 1, False)
    ]
    assert collect_sorted_rows(unique_checks_df.filter("NOT passed")) == [
        ("fact_order_lines", "natural", "source_row_id", 1, 2, False),
        ("fact_order_lines", "primary", "order_line_key", 1, 3, False),
    ]


def test_load_interrupted_after_dimensions_resumes_with_same_keys(spark, warehouse):
    def simulate_failure() -> None:
        raise OSError("lost the cluster")

    feed_df = create_order_feed_df(
        spark, line(1), line(2, customer_id="C-2", batch_date=FEBRUARY)
    )
    orders.load_new_batches(feed_df.filter(F.col("batch_date") == JANUARY), warehouse)
    with pytest.raises(OSError):
        orders.load_new_batches(feed_df, warehouse, after_dimensions=simulate_failure)
    after_failure = collect_order_tables(warehouse)
    assert (
        len(after_failure["dim_customer"]),
        len(after_failure["fact_order_lines"]),
    ) == (2, 1)

    report = orders.load_new_batches(feed_df, Warehouse.open(spark, warehouse.location))
    after_resume = collect_order_tables(warehouse)
    assert report.lines_read == 1
    assert after_resume["dim_customer"] == after_failure["dim_customer"]
    assert [(row[0], row[5]) for row in after_resume["fact_order_lines"]] == [
        (1, 1),
        (2, 2),
    ]


def test_out_of_order_batch_inserts_lines_without_overwriting_newer_data(
    spark, warehouse
):
    newer_line = line(1, batch_date=MARCH, sales="3")
    orders.load_new_batches(create_order_feed_df(spark, newer_line), warehouse)
    full_feed_df = create_order_feed_df(
        spark, newer_line, line(1, sales="1"), line(2, sales="2")
    )
    assert orders.load_new_batches(full_feed_df, warehouse).lines_read == 2
    assert collect_sorted_rows(
        warehouse.read(FACT_ORDER_LINES), "source_row_id", "sales"
    ) == [(1, 3), (2, 2)]

    version = warehouse.version
    assert orders.load_new_batches(full_feed_df, warehouse).lines_read == 0
    assert warehouse.version == version


def test_rejected_batches_leave_order_tables_unchanged_and_record_reason(
    spark, warehouse
):
    feed_df = create_order_feed_df(
        spark, line(1), line(2, profit="NaN"), *[line(3, batch_date=FEBRUARY)] * 2
    )
    results_df = strict.load_orders_strictly(feed_df, warehouse)
    assert collect_sorted_rows(results_df, "accepted", "fact_rows") == [(False, 0)] * 2
    assert not any(collect_order_tables(warehouse).values())
    assert collect_sorted_rows(warehouse.read(strict.REJECTED_BATCHES)) == [
        (JANUARY, 2, 1, 0, "bad_number profit"),
        (FEBRUARY, 2, 0, 1, ""),
    ]


def test_lines_with_missing_dimensions_are_queued_as_pending(spark, warehouse):
    orders.load_orders(create_order_feed_df(spark, line(1)), warehouse)
    dimension_paths = [warehouse.paths(dimension) for dimension in model.DIMENSIONS]
    incoming_df = create_order_feed_df(
        spark, line(2), line(2, sales="99", city="Oakby", ship_date="1/9/2016")
    )
    facts.load_ready_lines(incoming_df, warehouse)
    assert [
        warehouse.paths(dimension) for dimension in model.DIMENSIONS
    ] == dimension_paths
    assert collect_sorted_rows(
        warehouse.read(FACT_ORDER_LINES), "source_row_id", "sales"
    ) == [(1, 10), (2, 10)]
    assert collect_sorted_rows(
        warehouse.read(facts.PENDING_LINES), "line_no", "sales", "missing_keys"
    ) == [(2, 99, "ship_date_key,geography_key")]


def test_released_lines_are_dequeued_without_overwriting_newer_data(spark, warehouse):
    orders.load_orders(create_order_feed_df(spark, line(1)), warehouse)
    stale_line = line(1, sales="5", city="Oakby")
    newer_line = line(1, batch_date=FEBRUARY)
    pending_lines = [
        line(2, sales="6", city="Oakby"),
        line(3, city="Oakby", customer_id="C-9"),
    ]
    facts.load_ready_lines(
        create_order_feed_df(spark, stale_line, newer_line, *pending_lines), warehouse
    )
    orders.load_dimensions(create_order_feed_df(spark, stale_line), warehouse)

    assert facts.release_pending_lines(warehouse) == MergeCounts(
        inserted=1, unchanged=1
    )
    assert collect_sorted_rows(
        warehouse.read(FACT_ORDER_LINES), "source_row_id", "sales"
    ) == [(1, 10), (2, 6)]
    pending_df = warehouse.read(facts.PENDING_LINES)
    assert collect_sorted_rows(pending_df, "row_id", "missing_keys") == [
        (3, "customer_key")
    ]


def test_corrections_rewrite_only_affected_year_partitions(spark, warehouse):
    initial_lines = map(in_year, [1, 2, 3, 4, 5], [2014, 2015, 2016, 2017, 2017])
    orders.load_orders(create_order_feed_df(spark, *initial_lines), warehouse)
    before = get_partition_dirs_by_year(warehouse)
    moved_line = in_year(2, 2016, order_id="ignored")
    repriced_line = in_year(4, 2017, sales="7")
    repriced_line["ship_date"] = "6/9/2017"
    unmatched_lines = in_year(9, 2014), in_year(10, 2010)
    facts.apply_corrections(
        create_order_feed_df(spark, moved_line, repriced_line, *unmatched_lines),
        warehouse,
    )

    assert warehouse.read(model.DIM_DATE).count() == 9
    after = get_partition_dirs_by_year(warehouse)
    assert after[2014] == before[2014]
    assert 2015 not in after
    assert after[2016] > before[2016]
    assert after[2017].isdisjoint(before[2017])
    fact_df = warehouse.scan(FACT_ORDER_LINES)
    assert collect_sorted_rows(
        fact_df, "order_line_key", "order_year", "order_id", "sales"
    ) == [
        (1, 2014, "O-1", 10),
        (2, 2016, "O-1", 10),
        (3, 2016, "O-1", 10),
        (4, 2017, "O-1", 7),
        (5, 2017, "O-1", 10),
    ]


def test_refresh_resolves_names_against_newly_loaded_products(spark, warehouse):
    feed_df = create_order_feed_df(spark, line(1), line(2, product_id="P-2"))
    notes_df = notes(
        spark,
        note("Desk", entry("later"), run_date=MARCH),
        note("Desk", entry("earlier"), entry(" padded ", kind="\tuse_case")),
        note(0, entry(), product_name="Desk"),
        note("desk", None),
    )
    _, report = refresh(feed_df, notes_df, warehouse)
    assert collect_sorted_rows(warehouse.read(DIM_RECOMMENDATIONS)) == [
        (1, 2, MARCH, "later", "description", "a.example"),
        (2, 2, JANUARY, "padded", "use_case", "a.example"),
    ]
    assert report.entries_skipped == {"unknown_key": 1, "unresolved_product": 1}

    version = warehouse.version
    load_recommendations(notes_df, warehouse)
    load_recommendations(notes(spark), warehouse)
    assert warehouse.version == version
    assert collect_sorted_rows(warehouse.read(REJECTED_ENTRIES), "note_no") == [
        (3,),
        (4,),
    ]


def test_unknown_product_key_rejects_entire_run(spark, tmp_path):
    source = write_source(tmp_path, {model.DIM_PRODUCT: [(1, "P-1", "Desk", "A", "B")]})
    warehouse = Warehouse.open(spark, source).clone()
    notes_df = notes(
        spark,
        note(1, entry("refused", url="b.example")),
        note(66, entry(), entry()),
        note(1, entry("accepted"), run_date=FEBRUARY),
        note(77, entry(text=" "), run_date=FEBRUARY),
    )
    results_df = strict.load_recommendations_strictly(notes_df, warehouse)
    assert collect_sorted_rows(results_df) == [
        (JANUARY, 3, 2, False, 0),
        (FEBRUARY, 1, 0, True, 1),
    ]
    assert collect_sorted_rows(
        warehouse.read(DIM_RECOMMENDATIONS), "recommendation_text"
    ) == [("accepted",)]
    assert collect_sorted_rows(warehouse.read(strict.ORPHAN_KEYS)) == [(JANUARY, 66, 2)]


def test_late_arriving_line_in_processed_batch_is_loaded(spark, warehouse):
    processed_lines = [line(1), line(2, batch_date=FEBRUARY)]
    orders.load_new_batches(create_order_feed_df(spark, *processed_lines), warehouse)
    report = orders.load_new_batches(
        create_order_feed_df(spark, *processed_lines, line(3)), warehouse
    )
    assert report.lines_read == 2
    assert collect_sorted_rows(warehouse.read(FACT_ORDER_LINES), "source_row_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_released_line_does_not_overwrite_correction_from_regular_load(
    spark, warehouse
):
    facts.load_ready_lines(create_order_feed_df(spark, line(7)), warehouse)
    orders.load_orders(
        create_order_feed_df(spark, line(7, batch_date=FEBRUARY, sales="99")), warehouse
    )
    facts.release_pending_lines(warehouse)
    assert collect_sorted_rows(
        warehouse.read(FACT_ORDER_LINES), "source_row_id", "sales"
    ) == [(7, 99)]


def test_released_line_does_not_overwrite_correction_from_csv_export(
    spark, warehouse, tmp_path
):
    facts.load_ready_lines(create_order_feed_df(spark, line(7), line(8)), warehouse)
    (tmp_path / "export.csv").write_bytes(to_csv_bytes(line(7, sales="99")))
    orders.load_order_exports(spark, str(tmp_path / "export.csv"), warehouse.location)

    corrected_warehouse = Warehouse.open(spark, warehouse.location)
    facts.release_pending_lines(corrected_warehouse)
    assert collect_sorted_rows(
        corrected_warehouse.read(FACT_ORDER_LINES), "source_row_id", "sales"
    ) == [(7, 99), (8, 10)]
    assert corrected_warehouse.read(facts.PENDING_LINES).isEmpty()


def test_batched_table_stats_match_per_table_stats(spark, sources):
    for dataset in ("awkward", "empty"):
        with LoadTransaction(Warehouse.open(spark, sources[dataset])) as load:
            per_table_stats = [load.extent(table) for table in ORDER_TABLES]
            load.measure(ORDER_TABLES)
            assert [load.extent(table) for table in ORDER_TABLES] == per_table_stats


def test_correction_in_large_warehouse_rewrites_one_month_and_one_key_range(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("starmart.plans.load.SUBDIVIDE_FROM_ROWS", 2)
    customers = [
        (1, "C-1", "Ada Quill", "Consumer"),
        (5 << 20, "C-2", "Bo Reed", "Consumer"),
    ]
    warehouse = Warehouse.open(
        spark, write_source(tmp_path, {DIM_CUSTOMER: customers})
    ).clone()
    initial_lines = [line(month, order_date=f"{month}/1/2016") for month in (1, 2, 3)]
    orders.load_orders(create_order_feed_df(spark, *initial_lines), warehouse)
    initial_paths = {path for table in ORDER_TABLES for path in warehouse.paths(table)}

    orders.load_orders(
        create_order_feed_df(
            spark, initial_lines[1] | {"sales": "7", "segment": "Corporate"}
        ),
        warehouse,
    )
    rewritten_paths = initial_paths - {
        path for table in ORDER_TABLES for path in warehouse.paths(table)
    }
    assert sorted(path.rpartition("/")[2] for path in rewritten_paths) == [
        "key_range=0",
        "order_month=2",
    ]
    assert set(warehouse.retired_paths()) == rewritten_paths
    fact_df = warehouse.scan(FACT_ORDER_LINES).filter("order_year = 2016")
    assert collect_sorted_rows(fact_df, "source_row_id", "sales") == [
        (1, 10),
        (2, 7),
        (3, 10),
    ]
    assert collect_sorted_rows(warehouse.read(DIM_CUSTOMER), "segment") == [
        ("Consumer",),
        ("Corporate",),
    ]


def test_strict_load_writes_only_accepted_batches_to_all_order_tables(spark, warehouse):
    new_dimension_values = {
        "customer_id": "C-9",
        "product_id": "P-9",
        "city": "Oakby",
        "ship_mode": "Air",
    }
    rejected_line = line(
        2, batch_date=FEBRUARY, ship_date="2/2/2016", **new_dimension_values
    )
    accepted_lines = [
        line(1),
        line(1, batch_date=MARCH, sales="4", segment="A"),
        line(3, batch_date=MARCH),
    ]
    expected_warehouse = warehouse.clone()
    orders.load_orders(create_order_feed_df(spark, *accepted_lines), expected_warehouse)

    results_df = strict.load_orders_strictly(
        create_order_feed_df(spark, *accepted_lines, rejected_line, rejected_line),
        warehouse,
    )
    assert collect_sorted_rows(
        results_df, "batch_date", "accepted", "fact_rows", "fact_sales"
    ) == [
        (JANUARY, True, 1, 10),
        (FEBRUARY, False, 1, 10),
        (MARCH, True, 2, 14),
    ]
    assert collect_order_tables(warehouse) == collect_order_tables(expected_warehouse)


def test_strict_load_fails_when_fact_totals_do_not_reconcile(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(strict, "merge_lines", lambda load, lines: None)
    with pytest.raises(RuntimeError, match="rows and sales"):
        strict.load_orders_strictly(create_order_feed_df(spark, line(1)), warehouse)


def test_rollback_archives_rows_allows_older_updates_and_is_idempotent(
    spark, warehouse
):
    bad_lines = [
        line(row_id, batch_date=MARCH, sales="99", segment="Wrong") for row_id in (1, 2)
    ]
    feed_df = create_order_feed_df(spark, line(1), *bad_lines)
    original_warehouse = warehouse.clone()
    orders.load_orders(feed_df, warehouse)
    withdrawal.rollback_batch(feed_df, MARCH, original_warehouse, warehouse)
    assert collect_sorted_rows(
        warehouse.read(FACT_ORDER_LINES), "order_line_key", "sales"
    ) == [(1, 10)]
    assert collect_sorted_rows(warehouse.read(DIM_CUSTOMER), "segment") == [
        ("Consumer",)
    ]
    archived_rows = collect_sorted_rows(
        warehouse.read(withdrawal.WITHDRAWN_LINES), "source_row_id", "outcome", "sales"
    )
    assert archived_rows == [(1, "replaced", 99), (2, "deleted", 99)]

    version = warehouse.version
    withdrawal.rollback_batch(feed_df, MARCH, original_warehouse, warehouse)
    assert warehouse.version == version
    facts.load_ready_lines(
        create_order_feed_df(spark, line(1, batch_date=FEBRUARY, sales="5")), warehouse
    )
    assert collect_sorted_rows(warehouse.read(FACT_ORDER_LINES), "sales") == [(5,)]
