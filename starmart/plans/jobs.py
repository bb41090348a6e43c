"""Self-contained load jobs that do not modify their input.

``source`` is a directory containing the star schema and the raw feeds. Each job builds a new
warehouse at ``target`` (by default a new directory on shared storage) and returns a DataFrame read
from it. Use these jobs to dry-run a load, or to build the next version of a warehouse alongside
the current one.
"""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.metrics import metrics, money
from starmart.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    DIM_RECOMMENDATIONS,
    DIM_SHIP_MODE,
    FACT_ORDER_LINES,
    NOTE_FILES,
    ORDER_FEED,
    ORDER_FILES,
    ORDER_TABLES,
    PRODUCT_NOTES,
    STAR_TABLES,
    StarTable,
)
from starmart.operators.joins import filter_by_keys
from starmart.operators.star import (
    filter_order_lines,
    read_order_lines,
    with_attributes,
)
from starmart.operators.unions import union_all
from starmart.plans.facts import (
    apply_corrections,
    load_ready_lines,
    release_pending_lines,
)
from starmart.plans.load import LoadTransaction, should_subpartition
from starmart.plans.orders import (
    load_dimensions,
    load_new_batches,
    load_order_exports,
    load_orders,
)
from starmart.plans.recommendations import load_note_exports, load_recommendations
from starmart.plans.refresh import refresh
from starmart.plans.strict import load_orders_strictly, load_recommendations_strictly
from starmart.plans.upkeep import TARGET_FILE_BYTES, compact, copy_star, units
from starmart.plans.withdrawal import rollback_batch
from starmart.reports.inventory import category_overview, column_inventory
from starmart.reports.lookups import BUSINESS_KEYS, Lookup, find_lines
from starmart.reports.restatement import restate_sales
from starmart.sources.scratch import resolve_output_dir
from starmart.sources.tables import (
    read_for_parsing,
    read_table,
    create_small_df,
    table_path,
)
from starmart.sources.warehouse import Warehouse, cluster_for_write

log = logging.getLogger(__name__)

# The JSON archive has no date. A fixed load date keeps dry runs reproducible.
ARCHIVE_LOAD_DATE = date(2020, 2, 3)

# The fact table columns that reports filter on most often.
LOOKUP_COLUMNS = (
    "order_date_key",
    "ship_date_key",
    "customer_key",
    "product_key",
    "geography_key",
    "order_id",
)


def _clone_warehouse(spark: SparkSession, source: str, target: str | None) -> Warehouse:
    return Warehouse.open(spark, source).clone(target)


def _clone_with_clustered_fact(
    spark: SparkSession, source: str, target: str | None
) -> Warehouse:
    """Clone the warehouse and rewrite the fact table in its clustered layout."""
    warehouse = _clone_warehouse(spark, source, target)
    with LoadTransaction(warehouse) as load:
        fact = FACT_ORDER_LINES
        df = warehouse.read(FACT_ORDER_LINES)
        load.draft.replace(
            fact, cluster_for_write(fact, df), should_subpartition(df.count())
        )
        load.publish()
    return warehouse


def _get_latest_batch_date(spark: SparkSession, source: str) -> date | None:
    return read_table(spark, source, ORDER_FEED).agg(F.max("batch_date")).first()[0]


def warehouse_create(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Create and populate the seven tables, register SQL views and return the column inventory."""
    warehouse = Warehouse.create(spark, resolve_output_dir(spark, target))
    copy_star(Warehouse.open(spark, source), warehouse)
    warehouse.register_views()
    return column_inventory(warehouse)


def order_csv_first_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run an initial load from the CSV exports alone and return the fact table."""
    location = resolve_output_dir(spark, target)
    load_order_exports(spark, table_path(source, ORDER_FILES), location)
    return Warehouse.open(spark, location).read(FACT_ORDER_LINES)


def order_batch_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge all order feed batches into the star schema and return the fact table."""
    warehouse = _clone_warehouse(spark, source, target)
    load_orders(read_for_parsing(spark, source, ORDER_FEED), warehouse)
    return warehouse.read(FACT_ORDER_LINES)


def order_load_strict(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load or reject each order batch as a whole; return its status and the fact row count."""
    feed = read_for_parsing(spark, source, ORDER_FEED)
    return load_orders_strictly(feed, _clone_warehouse(spark, source, target))


def order_load_rerun(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch_date: date | None = None,
) -> DataFrame:
    """Load one batch (the latest by default) twice and return merge counts per run and table."""
    feed = read_for_parsing(spark, source, ORDER_FEED)
    batch = feed.filter(
        F.col("batch_date") == (batch_date or _get_latest_batch_date(spark, source))
    )
    location = _clone_warehouse(spark, source, target).location
    run_reports = []
    for run_no in (1, 2):
        warehouse = Warehouse.open(spark, location)
        counts = load_orders(batch, warehouse).tables
        counts_df = create_small_df(
            spark,
            [
                (run_no, name, c.inserted, c.changed, c.unchanged)
                for name, c in counts.items()
            ],
            "run_no int, table_name string, inserted bigint, changed bigint, unchanged bigint",
        )
        sizes_df = _get_table_sizes(warehouse).selectExpr(
            "table_name", "rows AS rows_after"
        )
        run_reports.append(
            counts_df.join(sizes_df, "table_name").select(
                *counts_df.columns, "rows_after"
            )
        )
    return union_all(run_reports)


def order_batch_withdrawal(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch_date: date | None = None,
) -> DataFrame:
    """Load all batches, roll back one (the second latest by default) and return the fact table."""
    original = Warehouse.open(spark, source)
    feed = read_for_parsing(spark, source, ORDER_FEED)
    warehouse = original.clone(target)
    load_orders(feed, warehouse)
    latest_batches = (
        feed.select("batch_date").distinct().orderBy(F.desc("batch_date")).take(2)
    )
    if latest_batches:
        rollback_batch(
            feed, batch_date or latest_batches[-1].batch_date, original, warehouse
        )
    fact_df = warehouse.read(FACT_ORDER_LINES)
    attributes = ["segment", "sub_category", "region"]
    lines = with_attributes(fact_df, warehouse, attributes, how="left", measure=True)
    return lines.select(*FACT_ORDER_LINES.columns, *attributes)


def sales_restatement(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the order feed and report the sales restatement by year, region and category."""
    warehouse = _clone_warehouse(spark, source, target)
    load_orders(read_for_parsing(spark, source, ORDER_FEED), warehouse)
    return restate_sales(
        Warehouse.open(spark, source), warehouse, f"{warehouse.location}/restatement"
    )


class _SimulatedFailure(Exception):
    """Raised to simulate a crash when testing recovery."""


def order_load_restart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Test recovery: fail the latest batch between the dimension and fact loads, then restart.

    Returns each table's row count before and after, which must match an uninterrupted load.
    """

    def simulate_failure() -> None:
        raise _SimulatedFailure

    feed = read_for_parsing(spark, source, ORDER_FEED)
    original = Warehouse.open(spark, source)
    reopen = partial(Warehouse.open, spark, original.clone(target).location)
    load_new_batches(
        feed.filter(F.col("batch_date") < _get_latest_batch_date(spark, source)),
        reopen(),
    )
    try:
        load_new_batches(feed, reopen(), after_dimensions=simulate_failure)
    except _SimulatedFailure:
        log.warning(
            "The load failed after its dimensions were published; starting it again"
        )
    load_new_batches(feed, reopen())

    recovered = reopen()
    totals_df = recovered.read(FACT_ORDER_LINES).agg(
        F.lit(FACT_ORDER_LINES.name).alias("table_name"),
        *metrics("total_sales", "total_profit"),
    )
    stats_df = union_all(
        [
            _get_table_sizes(original).selectExpr("table_name", "rows AS rows_before"),
            _get_table_sizes(recovered).withColumnRenamed("rows", "rows_after"),
            totals_df,
        ]
    )
    agg_exprs = [
        F.max(name).alias(name) for name in stats_df.columns if name != "table_name"
    ]
    return stats_df.groupBy("table_name").agg(*agg_exprs)


def _get_table_sizes(warehouse: Warehouse) -> DataFrame:
    return union_all(
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS rows",
            f"max({table.primary_key}) AS max_key",
        )
        for table in ORDER_TABLES
    )


def _load_dimension(
    spark: SparkSession, source: str, target: str | None, dimension: StarTable
) -> DataFrame:
    warehouse = _clone_warehouse(spark, source, target)
    load_dimensions(read_table(spark, source, ORDER_FEED), warehouse, [dimension])
    return warehouse.read(dimension)


def dim_date_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Add the feed's order and ship dates to the date dimension, keeping existing rows."""
    return _load_dimension(spark, source, target, DIM_DATE)


def dim_customer_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the feed's customers into the customer dimension, matching on customer ID."""
    return _load_dimension(spark, source, target, DIM_CUSTOMER)


def dim_product_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the feed's products into the product dimension, matching on ID and name."""
    return _load_dimension(spark, source, target, DIM_PRODUCT)


def dim_geography_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the feed's locations into their dimension, matching on postal code and city."""
    return _load_dimension(spark, source, target, DIM_GEOGRAPHY)


def dim_ship_mode_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Insert the feed's new ship modes, assigning surrogate keys in order of first arrival."""
    return _load_dimension(spark, source, target, DIM_SHIP_MODE)


def fact_upsert_guarded(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert lines whose dimension rows exist, leave the rest pending and return the fact table."""
    warehouse = _clone_warehouse(spark, source, target)
    load_ready_lines(read_for_parsing(spark, source, ORDER_FEED), warehouse)
    return warehouse.read(FACT_ORDER_LINES)


def held_lines_release(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load facts, then late-arriving dimensions, then pending lines; return the fact table.

    The result matches a normal load, except that new rows are assigned keys in a different order.
    """
    warehouse = _clone_warehouse(spark, source, target)
    feed = read_for_parsing(spark, source, ORDER_FEED)
    load_ready_lines(feed, warehouse)
    load_dimensions(feed, warehouse)
    release_pending_lines(warehouse)
    return warehouse.read(FACT_ORDER_LINES)


def fact_partition_corrections(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Partition facts by order year, apply feed corrections and report row movement per year."""
    warehouse = _clone_with_clustered_fact(spark, source, target)
    before_df = read_order_lines(warehouse)
    moves_df = apply_corrections(read_for_parsing(spark, source, ORDER_FEED), warehouse)
    moves_df = moves_df.filter("from_year != to_year")
    metric_dfs = [
        before_df.selectExpr("order_year", "lines AS lines_before"),
        moves_df.selectExpr("from_year AS order_year", "lines AS moved_out"),
        moves_df.selectExpr("to_year AS order_year", "lines AS moved_in"),
        read_order_lines(warehouse).selectExpr(
            "order_year", "lines AS lines_after", "sales"
        ),
    ]
    count_cols = ("lines_before", "moved_out", "moved_in", "lines_after")
    return (
        union_all(metric_dfs)
        .groupBy("order_year")
        .agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols),
            money("sum(sales)").alias("sales_after"),
        )
    )


def fact_clustered_write(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the fact table in its clustered layout and run the common lookups against it.

    Each lookup filters on one column, using the value from the latest order line.
    """
    lines = read_order_lines(_clone_with_clustered_fact(spark, source, target))
    latest = lines.orderBy(F.desc("order_line_key")).select(*LOOKUP_COLUMNS).first()
    lines_by_filter = {"none": lines}
    for name in LOOKUP_COLUMNS:
        lines_by_filter[name] = (
            filter_order_lines(lines, name, latest[name]) if latest else lines
        )
    return union_all(
        df.agg(
            F.lit(name).alias("filter_column"),
            *metrics("lines"),
            money("sum(sales)").alias("total_sales"),
        )
        for name, df in lines_by_filter.items()
    )


def order_line_lookup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the fact table and look up lines by customer, product, location and order per batch.

    Lookup keys come from each batch's first line whose row ID is already in the fact table,
    simulating a support team investigating a correction.
    """
    warehouse = _clone_with_clustered_fact(spark, source, target)
    feed = read_table(spark, source, ORDER_FEED).withColumnRenamed(
        "row_id", "source_row_id"
    )
    existing_df = filter_by_keys(
        warehouse.read(FACT_ORDER_LINES), feed.select("source_row_id")
    )
    keys = F.struct(
        *(F.struct(*cols).alias(kind) for kind, cols in BUSINESS_KEYS.items())
    )
    matches_by_batch = feed.join(existing_df, "source_row_id", "left_semi").groupBy(
        "batch_date"
    )
    requests = [
        (batch_date, Lookup(kind, tuple(line_keys[kind])))
        for batch_date, line_keys in matches_by_batch.agg(
            F.min_by(keys, "line_no")
        ).collect()
        for kind in BUSINESS_KEYS
    ]
    request_rows = [
        (i, batch_date, lookup.kind) for i, (batch_date, lookup) in enumerate(requests)
    ]
    requests_df = create_small_df(
        spark, request_rows, "request_no int, batch_date date, lookup string"
    )
    return (
        find_lines(spark, warehouse.location, [lookup for _, lookup in requests])
        .join(requests_df, "request_no")
        .select("batch_date", "lookup", *FACT_ORDER_LINES.columns)
    )


def warehouse_compaction(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: int = 8,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Simulate small files from repeated loads, compact them and report per year and table."""
    original = Warehouse.open(spark, source)
    warehouse = Warehouse.create(spark, resolve_output_dir(spark, target))
    if any(warehouse.paths(table) for table in STAR_TABLES):
        raise FileExistsError(f"{warehouse.location} is not empty")

    def write_small_files(load: LoadTransaction, table: StarTable) -> None:
        df = original.read(table)
        for remainder in range(loads):
            load.draft.append(
                table, df.filter(F.pmod(table.primary_key, loads) == remainder)
            )

    def count_files() -> dict[tuple, int]:
        all_units = (unit for table in STAR_TABLES for unit in units(warehouse, table))
        return {
            (unit.table.name, unit.partition): unit.file_count for unit in all_units
        }

    with LoadTransaction(warehouse) as load:
        load.together(
            *(partial(write_small_files, load, table) for table in STAR_TABLES)
        )
        load.publish()
    files_before = count_files()
    compact(warehouse, file_bytes=file_bytes)
    counts = [
        (*key, files_before[key], files_after)
        for key, files_after in count_files().items()
    ]
    schema = "name string, year int, files_before bigint, files_after bigint"
    join_condition = F.expr("name = table_name AND year <=> order_year")
    summary_df = union_all(
        _summarize_partitions(warehouse, table) for table in STAR_TABLES
    )
    return summary_df.join(create_small_df(spark, counts, schema), join_condition).drop(
        "name", "year"
    )


def _summarize_partitions(warehouse: Warehouse, table: StarTable) -> DataFrame:
    df, key = warehouse.scan(table), table.primary_key
    if table is not FACT_ORDER_LINES:
        df = df.selectExpr(
            key, "int(NULL) AS order_year", "NULL AS sales", "NULL AS profit"
        )
    return df.groupBy(F.lit(table.name).alias("table_name"), "order_year").agg(
        F.count("*").alias("row_count"),
        F.min(key).alias("min_key"),
        F.max(key).alias("max_key"),
        F.sum(F.col(key).cast("decimal(38,0)")).alias("key_sum"),
        *metrics("total_sales", "total_profit"),
    )


def recommendation_json_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_date: date = ARCHIVE_LOAD_DATE,
) -> DataFrame:
    """Load the JSON files as one run dated ``load_date`` and return the recommendations table."""
    location = _clone_warehouse(spark, source, target).location
    load_note_exports(spark, table_path(source, NOTE_FILES), location, load_date)
    return Warehouse.open(spark, location).read(DIM_RECOMMENDATIONS)


def recommendation_batch_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge product documents from all runs and return the recommendations table."""
    warehouse = _clone_warehouse(spark, source, target)
    load_recommendations(read_table(spark, source, PRODUCT_NOTES), warehouse)
    return warehouse.read(DIM_RECOMMENDATIONS)


def recommendation_load_strict(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load or reject each enrichment run as a whole; return its status and the table row count."""
    documents = read_table(spark, source, PRODUCT_NOTES)
    return load_recommendations_strictly(
        documents, _clone_warehouse(spark, source, target)
    )


def warehouse_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh all seven tables from both feeds and return an overview per sub-category."""
    warehouse = _clone_warehouse(spark, source, target)
    feed = read_for_parsing(spark, source, ORDER_FEED)
    refresh(feed, read_table(spark, source, PRODUCT_NOTES), warehouse)
    return category_overview(warehouse)
