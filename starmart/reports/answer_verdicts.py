"""Validation of answers to plain-English questions against the reference SQL results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.concurrency import run_concurrently
from starmart.operators.unions import union_all
from starmart.reports.plain_language import translate
from starmart.reports.question_suite import QUESTIONS, save_answers
from starmart.reports.questions import COMPARISON_YEAR
from starmart.sources.scratch import resolve_output_dir, save
from starmart.sources.warehouse import Warehouse

# The standard questions, worded to return the same columns as their reference SQL.
ENGLISH_QUESTIONS = {
    "total_revenue": "What is our total revenue?",
    "discount_by_category": "What is the average discount percentage per product category?",
    "region_performance": "How do sales, profit and margin break down by region?",
    "sales_by_year": "How have annual sales and order counts developed?",
    "top_products": "What are the five best-selling products, with units and profit?",
    "total_orders": "How many orders did we have?",
    "loss_making_subcategories": "Which sub-categories lost money? Show sales and orders.",
    "placed_vs_shipped": "Compare orders, units, sales and profit placed and shipped in {year}.",
}


def compare_answers(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Return one row of expected, actual and matching row counts, comparing columns by position."""
    combined_df = union_all(
        [
            expected_df.withColumn("is_expected", F.lit(True)),
            actual_df.toDF(*expected_df.columns).withColumn(
                "is_expected", F.lit(False)
            ),
        ]
    )
    return (
        combined_df.groupBy(expected_df.columns)
        .agg(
            F.expr("count_if(is_expected) AS wanted"),
            F.expr("count_if(NOT is_expected) AS got"),
        )
        .selectExpr(
            "coalesce(sum(wanted), 0) AS expected_rows",
            "coalesce(sum(got), 0) AS answered_rows",
            "coalesce(sum(least(wanted, got)), 0) AS matching_rows",
            "count_if(wanted != got) = 0 AS passed",
        )
    )


def plain_language_verdicts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    year: int = COMPARISON_YEAR,
) -> DataFrame:
    """Run each standard question in English and in SQL, then save and compare the results.

    Run this after changing the glossary, or when a new dimension value may be ambiguous.
    """
    snapshot = Warehouse.open(spark, source)
    output_dir = resolve_output_dir(spark, target)
    sql_answers = save_answers(snapshot, QUESTIONS, f"{output_dir}/sql", year=year)

    def validate_answer(name: str) -> DataFrame:
        question = ENGLISH_QUESTIONS[name].format(year=year)
        actual_df = save(
            spark.sql(translate(snapshot, question)), f"{output_dir}/english/{name}"
        )
        labels = F.lit(name).alias("question_name"), F.lit(question).alias("question")
        return compare_answers(sql_answers[name], actual_df).select(*labels, "*")

    return union_all(
        run_concurrently(
            spark, [partial(validate_answer, name) for name in ENGLISH_QUESTIONS]
        )
    )
