"""Ad hoc SQL on the star schema, and a suite that saves and reconciles the standard answers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.metrics import METRICS, money
from starmart.operators.concurrency import run_concurrently
from starmart.operators.unions import union_all
from starmart.reports.questions import COMPARISON_YEAR
from starmart.sources.scratch import resolve_output_dir, save
from starmart.sources.warehouse import Snapshot, Warehouse

# Placeholders in braces expand to the shared metric definitions, and :year is a query parameter.
_TEMPLATES = {
    "total_revenue": "SELECT {total_sales} AS total_revenue FROM fact_order_lines",
    "discount_by_category": """
        WITH per_product AS (
            SELECT product_key, sum(discount) AS discount, count(*) AS lines
            FROM fact_order_lines GROUP BY ALL
        )
        SELECT category, {avg_discount_pct} AS avg_discount_pct
        FROM per_product JOIN dim_product USING (product_key)
        GROUP BY ALL ORDER BY avg_discount_pct DESC, category
    """,
    "region_performance": """
        SELECT region, {total_sales} AS total_sales, {total_profit} AS total_profit,
               {profit_margin_pct} AS profit_margin_pct
        FROM fact_order_lines JOIN dim_geography USING (geography_key)
        GROUP BY ALL ORDER BY total_sales DESC, region
    """,
    "sales_by_year": """
        SELECT year, {total_sales} AS total_sales, {orders} AS orders
        FROM fact_order_lines JOIN dim_date ON date_key = order_date_key
        GROUP BY ALL ORDER BY year
    """,
    "top_products": """
        WITH per_product AS (
            SELECT product_key,
                   sum(sales) AS sales, sum(quantity) AS quantity, sum(profit) AS profit
            FROM fact_order_lines GROUP BY ALL
        )
        SELECT product_name, category, sub_category,
               {total_sales} AS total_sales, {units} AS total_units, {total_profit} AS total_profit
        FROM per_product JOIN dim_product USING (product_key)
        GROUP BY ALL ORDER BY total_sales DESC, product_name, category, sub_category LIMIT 5
    """,
    "total_orders": "SELECT {orders} AS total_orders FROM fact_order_lines",
    "loss_making_subcategories": """
        SELECT category, sub_category,
               {total_profit} AS total_profit, {total_sales} AS total_sales, {orders} AS orders
        FROM fact_order_lines JOIN dim_product USING (product_key)
        GROUP BY ALL HAVING total_profit < 0 ORDER BY total_profit, category, sub_category
    """,
    "placed_vs_shipped": """
        SELECT 'Placed in ' || :year AS basis, {orders} AS orders, {units} AS units,
               {total_sales} AS total_sales, {total_profit} AS total_profit
        FROM fact_order_lines
        WHERE order_year = :year
          AND order_date_key BETWEEN :year * 10000 + 101 AND :year * 10000 + 1231
        UNION ALL
        SELECT 'Shipped in ' || :year, {orders}, {units}, {total_sales}, {total_profit}
        FROM fact_order_lines
        WHERE ship_date_key BETWEEN :year * 10000 + 101 AND :year * 10000 + 1231
    """,
}
QUESTIONS = {
    name: template.format_map(METRICS) for name, template in _TEMPLATES.items()
}


def run_sql(
    spark: SparkSession, source: str, query: str, **parameters: object
) -> DataFrame:
    """Register the star schema tables as views and run a Spark SQL query against them."""
    Warehouse.open(spark, source).register_views()
    return spark.sql(query, args=parameters)


def save_answers(
    snapshot: Snapshot,
    queries: Mapping[str, str],
    output_dir: str,
    **parameters: object,
) -> dict[str, DataFrame]:
    """Run SQL queries against one snapshot and save each result to ``<output_dir>/<name>``."""
    snapshot.register_views()
    jobs = [
        partial(
            save, snapshot.spark.sql(query, args=parameters), f"{output_dir}/{name}"
        )
        for name, query in queries.items()
    ]
    return dict(zip(queries, run_concurrently(snapshot.spark, jobs)))


def reconcile(answers: Mapping[str, DataFrame], year: int) -> DataFrame:
    """Compare independently computed totals to detect dropped or duplicated order lines."""
    revenue_df = answers["total_revenue"].select("total_revenue")
    year_totals_df = answers["sales_by_year"].filter(F.col("year") == year)
    placed_df = answers["placed_vs_shipped"].filter("startswith(basis, 'Placed')")
    checks = {
        "regions_sum_to_total": (
            revenue_df,
            answers["region_performance"].select("total_sales"),
        ),
        "years_sum_to_total": (
            revenue_df,
            answers["sales_by_year"].select("total_sales"),
        ),
        "placed_sales_match_year": (
            year_totals_df.select("total_sales"),
            placed_df.select("total_sales"),
        ),
        "placed_orders_match_year": (
            year_totals_df.select("orders"),
            placed_df.select("orders"),
        ),
    }
    return union_all(
        union_all([expected_df.toDF("expected"), actual_df.toDF("actual")]).agg(
            F.lit(name).alias("check_name"),
            money("sum(expected)").alias("expected"),
            money("sum(actual)").alias("actual"),
        )
        for name, (expected_df, actual_df) in checks.items()
    ).withColumn("passed", F.expr("expected = actual"))


def question_suite_reconcile(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    year: int = COMPARISON_YEAR,
) -> DataFrame:
    """Save the answers to the eight standard questions and return four reconciliation checks."""
    snapshot = Warehouse.open(spark, source)
    output_dir = resolve_output_dir(spark, target)
    return reconcile(save_answers(snapshot, QUESTIONS, output_dir, year=year), year)
