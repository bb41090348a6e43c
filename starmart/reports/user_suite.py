"""Run user-defined natural-language questions and validate the answers against check queries."""

from __future__ import annotations

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from starmart.functions.metrics import METRICS
from starmart.model import MONEY_TOTAL
from starmart.operators.concurrency import run_concurrently
from starmart.operators.unions import union_all
from starmart.reports.answer_verdicts import compare_answers
from starmart.reports.glossary import UnclearQuestion
from starmart.reports.plain_language import translate
from starmart.sources import files
from starmart.sources.scratch import resolve_output_dir, save
from starmart.sources.tables import create_small_df
from starmart.sources.warehouse import Snapshot, Warehouse

EXAMPLE_SUITE = f"file:{Path(__file__).with_name('example_suite.toml')}"

_ENTRY_SCHEMA = "question_no int, question string, sql string, check string, verdict string, problem string"
_VALUES_SCHEMA = "question_no int, label string, value decimal(22,4), verdict string"


class SuiteEntry(NamedTuple):
    """A natural-language question and a Spark SQL query that returns the expected rows."""

    question: str
    check: str


@dataclass(frozen=True)
class EntryResult:
    """An entry's generated SQL, saved answer and failure reason, each of which may be None."""

    sql: str | None
    answer: DataFrame | None
    problem: str | None

    @property
    def verdict(self) -> str:
        """PASS or FAIL."""
        return "FAIL" if self.problem else "PASS"


def read_suite(spark: SparkSession, path: str) -> list[SuiteEntry]:
    """Read the ``[[entry]]`` tables of a TOML file, each with a ``question`` and a ``check``."""
    suite = tomllib.loads(files.read_text(spark, path))
    return [SuiteEntry(**entry) for entry in suite.get("entry", [])]


def run_suite(
    star: Snapshot, entries: Sequence[SuiteEntry], folder: str
) -> list[EntryResult]:
    """Run and validate all entries. An unclear question or invalid check fails only that entry.

    Each question, its exact SQL and its verdict are written to ``<folder>/entries``, and its
    result to ``<folder>/answers/<number>``.
    """
    star.register_views()
    numbered = list(enumerate(entries, start=1))
    jobs = (
        partial(_run_entry, star, entry, f"{folder}/answers/{n}")
        for n, entry in numbered
    )
    results = run_concurrently(star.spark, jobs)
    records = [
        (
            question_no,
            entry.question,
            result.sql,
            entry.check,
            result.verdict,
            result.problem,
        )
        for (question_no, entry), result in zip(numbered, results)
    ]
    save(
        create_small_df(star.spark, records, _ENTRY_SCHEMA).coalesce(1),
        f"{folder}/entries",
    )
    return results


def _run_entry(star: Snapshot, entry: SuiteEntry, folder: str) -> EntryResult:
    try:
        sql = translate(star, entry.question)
    except UnclearQuestion as translation_error:
        return EntryResult(None, None, str(translation_error))
    answer = save(star.spark.sql(sql), folder)
    try:
        # Wrap the check in a subquery to keep it read-only.
        expected = star.spark.sql(
            f"SELECT * FROM (\n{entry.check.strip().rstrip(';')}\n)"
        )
        expected, actual = _normalize_for_comparison(
            expected
        ), _normalize_for_comparison(answer)
        same_column_count = expected.columns == actual.columns
        passed = same_column_count and compare_answers(expected, actual).first().passed
    except (PySparkException, Py4JJavaError) as error:
        return EntryResult(
            sql, answer, f"The check failed: {str(error).strip().splitlines()[0]}"
        )
    return EntryResult(
        sql, answer, None if passed else "The check gives another result"
    )


def _normalize_for_comparison(df: DataFrame) -> DataFrame:
    """Rename columns by position, round numbers to four decimal places and cast all to string."""
    df = df.toDF(*(f"column_{position}" for position in range(len(df.columns))))
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    rounded = df.withColumns(
        {name: F.col(name).cast("decimal(38,4)") for name in numeric_cols}
    )
    return rounded.select(*(F.col(name).cast("string") for name in df.columns))


def _unpivot_answer(
    question_no: int, result: EntryResult, spark: SparkSession
) -> DataFrame:
    """Unpivot an answer to one labelled value per row, naming the metric if there are several."""
    if result.answer is None:
        return create_small_df(
            spark, [(question_no, None, None, result.verdict)], _VALUES_SCHEMA
        )
    columns = result.answer.columns
    metrics = [name for name in columns if name in METRICS]
    group_cols = columns[: columns.index(metrics[0])]

    def select_metric(name: str) -> DataFrame:
        parts = [*group_cols, F.lit(name)] if len(metrics) > 1 else group_cols
        return result.answer.select(
            F.lit(question_no).alias("question_no"),
            (F.concat_ws(" / ", *parts) if parts else F.lit(None).cast("string")).alias(
                "label"
            ),
            F.col(name).cast(MONEY_TOTAL).alias("value"),
            F.lit(result.verdict).alias("verdict"),
        )

    return union_all(map(select_metric, metrics))


def user_question_suite(
    spark: SparkSession,
    source: str,
    suite: str = EXAMPLE_SUITE,
    target: str | None = None,
) -> DataFrame:
    """Run and validate the questions in a suite file; return each answer's values and verdict."""
    star = Warehouse.open(spark, source)
    results = run_suite(
        star, read_suite(spark, suite), resolve_output_dir(spark, target)
    )
    value_dfs = (
        _unpivot_answer(n, result, spark) for n, result in enumerate(results, start=1)
    )
    return union_all([create_small_df(spark, [], _VALUES_SCHEMA), *value_dfs])
