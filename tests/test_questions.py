"""Test that business questions return the same results as functions, in SQL and in English."""

from __future__ import annotations

from functools import partial

import pytest

from starmart.model import (
    DIM_PRODUCT,
    DIM_RECOMMENDATIONS,
    FACT_ORDER_LINES,
    PRODUCT_COLUMNS,
)
from starmart.reports import questions
from starmart.reports.answer_verdicts import (
    ENGLISH_QUESTIONS,
    compare_answers,
    plain_language_verdicts,
)
from starmart.reports.plain_language import plain_language_question
from starmart.reports.products import top_products_by_region
from starmart.reports.question_suite import QUESTIONS, run_sql
from starmart.reports.user_suite import user_question_suite
from starmart.sources.tables import create_small_df
from tests.comparing import STATEMENTS, connect_duckdb, collect_sorted_rows
from tests.rows import JANUARY, MARCH, make_fact_row, write_source

DENORMALISED_LINES_SQL = """
    fact_order_lines JOIN dim_customer USING (customer_key) JOIN dim_product USING (product_key)
    JOIN dim_geography USING (geography_key) JOIN dim_ship_mode USING (ship_mode_key)
"""


def collect_tuples(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


@pytest.mark.parametrize("name", QUESTIONS)
def test_sql_query_returns_same_rows_in_same_order(spark, sources, name):
    expected_df = getattr(questions, name)(spark, sources["awkward"])
    sql_df = run_sql(spark, sources["awkward"], QUESTIONS[name], year=2016)
    assert sql_df.dtypes == expected_df.dtypes
    assert collect_tuples(sql_df) == collect_tuples(expected_df)


@pytest.mark.parametrize("name", ENGLISH_QUESTIONS)
def test_english_query_returns_same_rows_in_same_order(spark, sources, name):
    question = ENGLISH_QUESTIONS[name].format(year=2016)
    english_df = plain_language_question(spark, sources["medium"], question)
    expected_df = getattr(questions, name)(spark, sources["medium"])
    assert collect_tuples(english_df) == collect_tuples(expected_df)


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_default_question_does_not_depend_on_specific_values(spark, sources, data):
    result_df = plain_language_question(spark, sources[data])
    assert result_df.columns == [
        *PRODUCT_COLUMNS,
        "total_sales",
        "profit_margin_pct",
        "use_case",
    ]
    assert result_df.isEmpty() == (data == "empty")


def test_english_query_distinguishes_order_date_from_ship_date(spark, sources):
    question = (
        "Compare orders, units, sales and profit placed in 2015 versus shipped in 2015."
    )
    english_rows = collect_sorted_rows(
        plain_language_question(spark, sources["medium"], question)
    )
    assert english_rows == collect_sorted_rows(
        questions.placed_vs_shipped(spark, sources["medium"], 2015)
    )


def test_english_query_ranks_within_groups(spark, sources):
    question = "Top 3 products in each region per year by sales, with units and profit?"
    english_df = plain_language_question(spark, sources["awkward"], question)
    expected_rows = collect_sorted_rows(
        top_products_by_region(spark, sources["awkward"], 3)
    )
    assert collect_tuples(english_df) == [(*row[:2], *row[3:]) for row in expected_rows]


def test_negative_total_profit_query_matches_loss_making_report(spark, sources):
    question = "Which sub-categories had negative total profit? Show sales and orders."
    english_df = plain_language_question(spark, sources["medium"], question)
    expected_df = questions.loss_making_subcategories(spark, sources["medium"])
    assert collect_tuples(english_df) == collect_tuples(expected_df)


def test_joining_product_notes_does_not_double_count_sales(spark, tmp_path):
    tables = {
        DIM_PRODUCT: [(1, "P-1", "Desk", "A", "B"), (2, "P-2", "Lamp", "A", "B")],
        FACT_ORDER_LINES: [make_fact_row(1), make_fact_row(2, product_key=2, sales=4)],
        DIM_RECOMMENDATIONS: [
            (1, 1, MARCH, "For writing.", "use_case", "a.example"),
            (2, 1, JANUARY, "Outdated.", "use_case", "b.example"),
            (3, 1, MARCH, "Sturdy.", "description", "a.example"),
        ],
    }
    ask = partial(plain_language_question, spark, write_source(tmp_path, tables))
    assert collect_tuples(ask("What are the top 2 products and their use cases?")) == [
        ("Desk", "A", "B", 10, "For writing."),
        ("Lamp", "A", "B", 4, None),
    ]
    assert collect_sorted_rows(
        ask('Show the description of "Desk"'), "description"
    ) == [("Sturdy.",)]


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_all_builtin_questions_pass_validation(spark, sources, data):
    verdicts_df = plain_language_verdicts(spark, sources[data])
    assert collect_sorted_rows(
        verdicts_df, "question_name", "matching_rows", "passed"
    ) == [
        (
            name,
            len(connect_duckdb(sources[data]).sql(STATEMENTS[name]).fetchall()),
            True,
        )
        for name in sorted(QUESTIONS)
    ]


def test_comparison_fails_on_changed_or_duplicate_row(spark):
    expected_df = create_small_df(
        spark, [("a", 1), ("b", None), ("c", 3)], "name string, total int"
    )
    actual_df = create_small_df(
        spark, [("a", 1), ("a", 1), ("b", None), ("c", 4)], "x string, y int"
    )
    assert collect_sorted_rows(compare_answers(expected_df, actual_df)) == [
        (3, 4, 2, False)
    ]


@pytest.mark.parametrize(
    ("question", "columns", "rest"),
    [
        (
            "What were sales and orders by region for Technology shipped in 2016?",
            "region, sum(sales), count(DISTINCT order_id)",
            "WHERE category = 'Technology' AND ship_date_key // 10000 = 2016"
            " GROUP BY 1 ORDER BY 2 DESC",
        ),
        (
            "How many customers in the East and the West ordered office supplies"
            " from 2015 to 2016?",
            "count(DISTINCT customer_key)",
            "WHERE region IN ('East', 'West') AND category = 'Office Supplies'"
            " AND order_date_key BETWEEN 20150101 AND 20161231",
        ),
        (
            "Which three states had the lowest profit in 2014 and 2017?",
            "state, sum(profit)",
            "WHERE order_date_key // 10000 IN (2014, 2017) GROUP BY 1 ORDER BY 2, 1 LIMIT 3",
        ),
        (
            "Units in the East vs the West, 2015 vs 2016",
            "order_date_key // 10000, region, sum(quantity)",
            "WHERE region IN ('East', 'West') AND order_date_key // 10000 IN (2015, 2016)"
            " GROUP BY 1, 2 ORDER BY 1, 2",
        ),
        (
            'Top 2 segments by line items for "Same Day"',
            "segment, count(*)",
            "WHERE ship_mode = 'Same Day' GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 2",
        ),
        (
            "Show the margin of the five best-selling products.",
            f"{', '.join(PRODUCT_COLUMNS)}, (100 * sum(profit) / sum(sales))::DECIMAL(20, 2), sum(sales)",
            "GROUP BY 1, 2, 3 HAVING sum(sales) != 0 ORDER BY 5 DESC LIMIT 5",
        ),
        (
            "Show the profit of the top 5 products by sales.",
            f"{', '.join(PRODUCT_COLUMNS)}, sum(profit), sum(sales)",
            "GROUP BY 1, 2, 3 ORDER BY 5 DESC LIMIT 5",
        ),
        (
            "What are the best-selling products?",
            f"{', '.join(PRODUCT_COLUMNS)}, sum(sales)",
            "GROUP BY 1, 2, 3 ORDER BY 4 DESC, 1, 2, 3",
        ),
        (
            "What are the top 5 selling products?",
            f"{', '.join(PRODUCT_COLUMNS)}, sum(sales)",
            "GROUP BY 1, 2, 3 ORDER BY 4 DESC LIMIT 5",
        ),
        (
            "Which is the least profitable region?",
            "region, sum(profit)",
            "GROUP BY 1 ORDER BY 2 LIMIT 1",
        ),
        (
            "Who are the top 2000 customers by sales?",
            "customer_id, customer_name, sum(sales)",
            "GROUP BY 1, 2 ORDER BY 3 DESC, 1 LIMIT 2000",
        ),
        *(
            (
                f"What were sales {period}?",
                "sum(sales)",
                f"WHERE order_date_key BETWEEN {date_range}",
            )
            for period, date_range in {
                "in 2015-2017": "20150101 AND 20171231",
                "in 2015 to 2017": "20150101 AND 20171231",
                "in March 2016": "20160301 AND 20160331",
                "from November 2015 to Q1 2016": "20151101 AND 20160331",
                "between February and April 2016": "20160201 AND 20160430",
                "from 2016-02-29 through 2016-03-05": "20160229 AND 20160305",
            }.items()
        ),
        (
            "Units sold in March",
            "sum(quantity)",
            "WHERE order_date_key // 100 % 100 = 3",
        ),
        (
            "Sales of Furniture products in all regions",
            "sum(sales)",
            "WHERE category = 'Furniture'",
        ),
        ("Sales by country", "country, sum(sales)", "GROUP BY 1 ORDER BY 2 DESC"),
        (
            "How many lines lost money by category?",
            "category, count(*)",
            "WHERE profit < 0 GROUP BY 1 ORDER BY 2 DESC",
        ),
        (
            "What is the average days to ship by ship mode?",
            "ship_mode, avg(days_to_ship)::DECIMAL(22, 4)",
            "GROUP BY 1 ORDER BY 2 DESC",
        ),
    ],
)
def test_english_query_filters_and_ranks(spark, sources, question, columns, rest):
    expected = connect_duckdb(sources["medium"]).sql(
        f"SELECT {columns} FROM {DENORMALISED_LINES_SQL} {rest}"
    )
    english_df = plain_language_question(spark, sources["medium"], question)
    assert collect_tuples(english_df) == expected.fetchall()


def test_selected_metric_order_does_not_affect_ranking(spark, sources):
    def get_top_products(selected_metrics: str) -> list[tuple]:
        question = f"Show {selected_metrics} of the top 5 products"
        return collect_tuples(
            plain_language_question(spark, sources["medium"], question).select(
                *PRODUCT_COLUMNS
            )
        )

    top_by_sales = collect_tuples(
        questions.top_products(spark, sources["medium"]).select(*PRODUCT_COLUMNS)
    )
    assert (
        get_top_products("margin, units and profit")
        == get_top_products("profit, margin and units")
        == top_by_sales
    )


def test_user_suite_records_sql_and_isolates_entry_failures(spark, sources, tmp_path):
    by_region_sql = (
        "FROM fact_order_lines JOIN dim_geography USING (geography_key) GROUP BY region"
    )
    checks = [
        (
            "Units and lines by region",
            f"SELECT region, double(sum(quantity)), count(*) {by_region_sql};",
        ),
        ("Units by region", f"SELECT region, count(*) {by_region_sql}"),
        ("Units by region", "SELECT nothing FROM nowhere"),
        ("Units by region", "DROP VIEW dim_geography"),
        ("Units", "SELECT 1 / (count(*) - count(*)) FROM fact_order_lines"),
        ("Units by mood", "SELECT 1"),
    ]
    suite_path = tmp_path / "suite.toml"
    suite_path.write_text(
        "".join(f"[[entry]]\nquestion = '{q}'\ncheck = '{c}'\n" for q, c in checks)
    )
    result_df = user_question_suite(
        spark, sources["small"], str(suite_path), str(tmp_path / "run")
    )

    expected_verdicts = [
        (1, "PASS"),
        *((question_no, "FAIL") for question_no in range(2, 7)),
    ]
    entries_df = spark.read.parquet(f"{tmp_path}/run/entries")
    assert (
        collect_sorted_rows(entries_df, "question_no", "verdict") == expected_verdicts
    )
    assert (
        collect_sorted_rows(result_df.select("question_no", "verdict").distinct())
        == expected_verdicts
    )
    assert ("East / units",) in collect_sorted_rows(result_df, "label")
    recorded_sql = dict(collect_sorted_rows(entries_df, "question_no", "sql"))
    assert recorded_sql[6] is None
    assert collect_sorted_rows(spark.sql(recorded_sql[1])) == collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/run/answers/1")
    )
