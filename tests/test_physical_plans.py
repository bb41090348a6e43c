"""Use small datasets to test physical plan properties that only matter at scale."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import catalog
from starmart.model import DIM_CUSTOMER, FACT_ORDER_LINES, ORDER_FEED, ORDER_FILES
from starmart.operators import joins
from starmart.operators.dedup import arrival_position
from starmart.operators.joins import TableStats, KeySet, prepare_for_skew_join
from starmart.operators.star import (
    filter_order_lines,
    read_order_lines,
    placed_between,
    with_attributes,
)
from starmart.plans.orders import with_dimension_keys
from starmart.plans.recommendations import resolve_products
from starmart.plans.screening import get_valid_lines
from starmart.plans.upkeep import copy_star
from starmart.reports.lookups import Lookup, find_lines
from starmart.reports.products import top_products_by_region
from starmart.reports.question_suite import QUESTIONS, run_sql
from starmart.reports.questions import region_performance
from starmart.sources.order_csv import parse_order_files
from starmart.sources.scratch import get_checkpoint_dir
from starmart.sources.tables import read_for_parsing, read_table, table_path
from starmart.sources.warehouse import Warehouse
from tests.rows import to_csv_bytes, make_fact_row, create_df, line


@pytest.fixture
def final_plan(settings, capsys):
    """Provide a function that runs a query and returns its final adaptive (AQE) plan."""
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    settings({"spark.sql.debug.maxToStringFields": "200"})

    def run_and_explain(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return run_and_explain


@pytest.fixture
def hot_keys(spark, settings, like_a_cluster) -> DataFrame:
    """Return rows where a third share one ``key``, and lower the AQE thresholds to detect skew."""
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    ids_df = spark.range(0, 30_000, 1, 8)
    return ids_df.selectExpr("if(id % 3 = 0, 1, id) AS key", "md5(string(id)) AS text")


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def test_order_date_filters_use_partition_pruning_and_pushdown(
    spark, sources, warehouse, final_plan
):
    copy_star(Warehouse.open(spark, sources["small"]), warehouse, [FACT_ORDER_LINES])
    lines_df = read_order_lines(warehouse)
    for query in (
        placed_between(lines_df, date(2016, 3, 1), date(2016, 3, 31)),
        filter_order_lines(lines_df, "order_date_key", 20160301),
    ):
        plan = final_plan(query)
        assert re.search(r"PartitionFilters: \[[^]]*order_year#\d+ [>]?= 2016", plan)
        assert re.search(r"PushedFilters: \[[^]]*order_date_key,20160301", plan)


def test_report_reads_only_required_columns_and_dimensions(spark, sources, final_plan):
    plan = final_plan(region_performance(spark, sources["small"]))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "geography_key:bigint,region:string",
        "geography_key:bigint,sales:decimal(12,4),profit:decimal(12,4)",
    ]


def test_each_field_is_parsed_once(spark, sources, final_plan):
    plan = final_plan(get_valid_lines(read_table(spark, sources["small"], ORDER_FEED)))
    assert plan.count("RLIKE") <= 10


def test_archived_csv_files_are_split_once_without_shuffle(spark, sources, final_plan):
    plan = final_plan(
        parse_order_files(read_table(spark, sources["small"], ORDER_FILES))
    )
    assert "Exchange" not in plan
    header_expr, whole_file_expr = "concat", "text"
    assert sorted(re.findall(r"regexp_extract_all\((\w+)", plan)) == [
        header_expr,
        whole_file_expr,
    ]


def test_large_csv_file_is_parsed_on_all_cores(spark):
    files_df = create_df(
        spark,
        ORDER_FILES,
        (1, to_csv_bytes(*map(line, range(12_000)))),
        (2, to_csv_bytes(line(0))),
    )
    partition_sizes = count_rows_per_partition(parse_order_files(files_df))
    assert sum(partition_sizes) == 12_001
    assert len(partition_sizes) == spark.sparkContext.defaultParallelism


def test_feed_is_repartitioned_only_if_it_has_too_few_files(
    spark, sources, tmp_path, final_plan
):
    single_file_df = read_for_parsing(spark, sources["large"], ORDER_FEED)
    assert (
        len(count_rows_per_partition(single_file_df))
        == spark.sparkContext.defaultParallelism
    )
    single_file_df.write.parquet(table_path(tmp_path, ORDER_FEED))
    multi_file_df = read_for_parsing(spark, str(tmp_path), ORDER_FEED)
    assert "Exchange" not in final_plan(multi_file_df.select("line_no"))


def test_top_products_by_region_applies_group_limit_before_shuffle(
    spark, sources, final_plan
):
    plan = final_plan(top_products_by_region(spark, sources["small"]))
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "job", ["geography_rollup", "segment_region_category_cube", "rolling_sales"]
)
def test_subtotals_scan_fact_table_once_without_expand(
    spark, sources, final_plan, monkeypatch, job
):
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget

    def write_with_plan_capture(df: DataFrame):
        plans.append(final_plan(df))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write_with_plan_capture))
    plans.append(final_plan(catalog.discover_jobs()[job](spark, sources["small"])))
    assert "".join(plans).count("fact_order_lines.parquet") == 1
    assert "Expand" not in "".join(plans)


def test_sql_year_filter_prunes_partitions(spark, sources, warehouse, final_plan):
    copy_star(Warehouse.open(spark, sources["small"]), warehouse, [FACT_ORDER_LINES])
    sql_df = run_sql(
        spark, warehouse.location, QUESTIONS["placed_vs_shipped"], year=2016
    )
    english_df = catalog.discover_jobs()["plain_language_question"](
        spark, warehouse.location, "Sales in May 2016"
    )
    for query in (sql_df, english_df):
        assert re.search(
            r"PartitionFilters: \[[^]]*order_year#\d+ = 2016", final_plan(query)
        )


def test_lookup_skips_row_groups_that_min_max_stats_cannot_prune(spark, warehouse):
    """Each of the four files has keys spanning the full range, with no duplicate values."""
    template_df = create_df(spark, FACT_ORDER_LINES, make_fact_row(0))
    lines_df = template_df.withColumn(
        "n", F.expr("explode(sequence(0L, 3999L))")
    ).withColumns(
        {
            "customer_key": F.col("n"),
            "order_id": F.expr("'O-' || n"),
            "order_date_key": F.expr("20140101 + 10000 * (n % 4)"),
        }
    )
    draft = warehouse.begin()
    draft.append(FACT_ORDER_LINES, lines_df)
    draft.append(
        DIM_CUSTOMER,
        create_df(spark, DIM_CUSTOMER, (2001, "C-1", "Ada Quill", "Consumer")),
    )
    warehouse.publish(draft)

    for lookup in (Lookup("customer", ("C-1",)), Lookup("order", ("O-2001",))):
        session = spark.newSession()
        session.conf.set("spark.sql.adaptive.enabled", "false")
        result_df = find_lines(session, warehouse.location, [lookup])
        assert [row.customer_key for row in result_df.collect()] == [2001]
        leaves = result_df._jdf.queryExecution().executedPlan().collectLeaves()
        (scan,) = (
            n
            for n in map(leaves.apply, range(leaves.size()))
            if "parquet" in n.nodeName()
        )
        assert scan.metrics().apply("numOutputRows").value() == 1000


def test_string_keys_prefilter_large_table_by_hash(spark, like_a_cluster, final_plan):
    stored_df = spark.range(100).selectExpr(
        "string(id) AS code", "string(id % 7) AS name"
    )
    filtered_df = KeySet(stored_df.filter("code = '12'"), 1).narrow(
        stored_df, TableStats(100, {})
    )
    assert "BroadcastHashJoin" in final_plan(filtered_df)
    assert filtered_df.collect() == [("12", "5")]


@pytest.mark.parametrize(
    "job",
    [
        "customer_value_ranking",
        "unprofitable_best_sellers",
        "product_hierarchy_rollup",
        "customer_clusters",
        "monthly_sales_forecast",
        "duplicate_row_id_check",
    ],
)
def test_finished_job_removes_intermediate_checkpoints(spark, sources, job):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    existing_paths = set(checkpoint_dir.iterdir())
    result_df = catalog.discover_jobs()[job](spark, sources["small"])
    (result_dir,) = set(checkpoint_dir.iterdir()) - existing_paths
    assert all(result_dir.name in file for file in result_df.inputFiles())


def test_only_small_key_sets_are_broadcast(
    spark, like_a_cluster, final_plan, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 5)
    df = spark.range(100)
    table_stats = TableStats.of(df, ["id"])
    small_table_stats = TableStats(5, {"id": 4})
    small_key_set, large_key_set = (KeySet(spark.range(size), size) for size in (5, 6))
    for query in (small_key_set.narrow(df, table_stats), small_key_set.remove_from(df)):
        assert "BroadcastHashJoin" in final_plan(query)
    for query in (
        large_key_set.narrow(df, table_stats),
        large_key_set.remove_from(df),
        small_key_set.narrow(df, small_table_stats),
    ):
        assert "Broadcast" not in final_plan(query)


def test_large_batch_of_mostly_new_keys_still_prefilters_table(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 5)
    stored_df = spark.range(100)
    written_df = spark.range(200)
    batch_keys = KeySet(spark.range(97, 200), 103)
    assert batch_keys.narrow(stored_df, TableStats.of(stored_df, ["id"])).count() == 3
    assert (
        batch_keys.narrow(written_df, TableStats.of(stored_df, ["id"])).count() == 103
    )


def test_join_with_own_aggregate_uses_skew_join(hot_keys, final_plan):
    totals_df = hot_keys.groupBy("key").count()
    assert "skew=true" not in final_plan(hot_keys.join(totals_df, "key"))
    assert "skew=true" in final_plan(
        hot_keys.join(prepare_for_skew_join(totals_df), "key")
    )


def test_shuffled_dimension_uses_skew_join_for_hot_customer(
    spark, sources, hot_keys, final_plan
):
    star = Warehouse.open(spark, sources["small"])
    lines_df = hot_keys.withColumnRenamed("key", DIM_CUSTOMER.primary_key)
    assert "skew=true" in final_plan(with_attributes(lines_df, star, ["segment"]))


def test_dimension_key_lookup_salts_hot_customer_without_aqe(
    spark, sources, hot_keys, settings, monkeypatch
):
    settings({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr("starmart.plans.orders.KEYED_DIMENSIONS", [DIM_CUSTOMER])
    position = arrival_position("date'2020-01-01'", "0", "xxhash64(text)")
    lines_df = hot_keys.select(F.expr("string(key) AS customer_id"), position)
    partition_sizes = count_rows_per_partition(
        with_dimension_keys(lines_df, Warehouse.open(spark, sources["small"]))
    )
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 2 * sum(partition_sizes) / len(partition_sizes)


def test_resolve_products_uses_skew_join_for_hot_product_name(
    spark, hot_keys, final_plan
):
    documents_df = hot_keys.selectExpr(
        "nullif(key, key) AS product_key", "string(key) AS product_name", "text"
    )
    products_df = spark.range(500).selectExpr(
        "id AS product_key", "string(id) AS product_name"
    )
    assert "skew=true" in final_plan(resolve_products(documents_df, products_df))
