"""Translation of plain-English business questions to SQL using the shared metric definitions.

Phrases not in the glossary are looked up as dimension values, such as a region or a product name.
If any phrase is unresolved, the question is rejected to avoid misinterpreting it. The generated
SQL can be saved for an analyst to review.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import replace
from textwrap import indent

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import to_date_key
from starmart.functions.metrics import DISTINCT_METRICS, METRICS, required_columns
from starmart.model import DIM_DATE, FACT_ORDER_LINES, PRODUCT_COLUMNS
from starmart.operators.star import ATTRIBUTES
from starmart.operators.unions import union_all
from starmart.reports.enrichment import latest_note
from starmart.reports.glossary import Request, UnclearQuestion, interpret
from starmart.sources.warehouse import Snapshot, Warehouse

# Attributes that a question can filter by value. If a value matches several, the first is used.
_NAMED_ATTRIBUTES = (
    "region segment category sub_category ship_mode month_name day_name country state city"
    " product_name customer_name"
).split()

_DATE_KEYS = {"Placed": "order_date_key", "Shipped": "ship_date_key"}

EXAMPLE_QUESTION = (
    "Show sales, margin and use cases of the top 10 products shipped in 2016."
)


def find_values(snapshot: Snapshot, phrases: list[str]) -> dict[str, list[str]]:
    """Match phrases against lowercased dimension values and group them by attribute."""
    if not phrases:
        return {}
    values_df = union_all(
        snapshot.read(FACT_ORDER_LINES.references[ATTRIBUTES[name][0]]).selectExpr(
            f"lower({name}) AS phrase", f"{index} AS attribute"
        )
        for index, name in enumerate(_NAMED_ATTRIBUTES)
    )
    matches = dict(
        values_df.filter(F.col("phrase").isin(phrases))
        .groupBy("phrase")
        .min()
        .collect()
    )
    if unmatched := [phrase for phrase in phrases if phrase not in matches]:
        raise UnclearQuestion(
            f"Neither a known term nor a value: {', '.join(unmatched)}"
        )
    filters = defaultdict(list)
    for phrase, index in sorted(matches.items()):
        filters[_NAMED_ATTRIBUTES[index]].append(phrase)
    return filters


def translate(snapshot: Snapshot, question: str) -> str:
    """Translate a question to Spark SQL over the star schema views, or raise UnclearQuestion.

    Results are sorted by the ranking if any, else by date for time series, else by the first metric.
    """
    request = interpret(question)
    filters = find_values(snapshot, request.phrases)
    if request.compares:
        request = replace(request, by=list(dict.fromkeys([*request.by, *filters])))
    query = "\nUNION ALL\n".join(
        _build_aggregate_query(request, filters, date_role)
        for date_role in request.roles
    )
    if not request.by:
        return query

    basis_columns = ["basis"] if len(request.roles) > 1 else []
    columns = [*basis_columns, *request.by, *request.metrics]
    ranking = request.ranking
    order_by = _build_order_by(request)
    if ranking and ranking.within and ranking.limit:
        rank_sql = f"row_number() OVER (PARTITION BY {_join_with_commas(ranking.within)} ORDER BY {order_by})"
        query = _build_select(["*", f"{rank_sql} AS place"], _format_subquery(query))
        query = f"{_build_select(columns, _format_subquery(query))}\nWHERE place <= {ranking.limit}"
    if request.notes:
        # Join notes after aggregating so that fan-out cannot inflate the totals.
        from_clause = "dim_product_recommendations JOIN dim_product USING (product_key)"
        notes_query = f"{_build_select([*PRODUCT_COLUMNS, *map(latest_note, request.notes)], from_clause)}\nGROUP BY ALL"
        join_sql = f"{_format_subquery(query)}\nLEFT JOIN {_format_subquery(notes_query)} USING ({_join_with_commas(PRODUCT_COLUMNS)})"
        query = _build_select([*columns, *request.notes], join_sql)
    query += f"\nORDER BY {_join_with_commas([*(ranking.within if ranking else []), order_by])}"
    if ranking and ranking.limit and not ranking.within:
        query += f"\nLIMIT {ranking.limit}"
    return query


def _build_order_by(request: Request) -> str:
    if request.ranking:
        metric = request.ranking.metric
        ascending = request.ranking.lowest_first
    elif {"year", "full_date"} & set(request.by):
        return _join_with_commas(request.by)
    else:
        metric = request.metrics[0]
        ascending = request.losses == "groups"
    return _join_with_commas(
        [f"{metric} {'ASC' if ascending else 'DESC'} NULLS LAST", *request.by]
    )


def _build_aggregate_query(
    request: Request, filters: dict[str, list[str]], date_role: str
) -> str:
    """Build the grouped metrics query, using order or ship date for periods and the calendar join."""
    dimensions = {}
    for join_key, _ in map(ATTRIBUTES.get, [*request.by, *filters]):
        dimension = FACT_ORDER_LINES.references[join_key]
        dimensions[_DATE_KEYS[date_role] if dimension is DIM_DATE else join_key] = (
            dimension
        )

    columns = [*request.by, *(f"{METRICS[name]} AS {name}" for name in request.metrics)]
    if len(request.roles) > 1:
        basis = " in ".join([date_role, *(period.name for period in request.periods)])
        columns.insert(0, f"'{basis}' AS basis")
    clauses = [
        _build_select(
            columns,
            _format_subquery(_build_fact_query(request, date_role, list(dimensions))),
        )
    ]
    for join_key, dimension in dimensions.items():
        join_condition = (
            f"ON date_key = {join_key}"
            if dimension is DIM_DATE
            else f"USING ({join_key})"
        )
        clauses.append(f"JOIN {dimension.name} {join_condition}")
    if filters:
        predicates = (
            f"lower({name}) IN ({_join_with_commas(map(_quote_literal, filters[name]))})"
            for name in filters
        )
        clauses.append(f"WHERE {' AND '.join(predicates)}")
    if request.by:
        clauses.append(f"GROUP BY {_join_with_commas(request.by)}")
    if request.losses == "groups":
        clauses.append("HAVING sum(profit) < 0")
    return "\n".join(clauses)


def _build_fact_query(request: Request, date_role: str, join_keys: list[str]) -> str:
    """Build the subquery that filters the fact table.

    When exactly one large dimension is joined and the metrics allow it, rows are pre-aggregated by
    join key to reduce the join input and avoid skew from hot keys.
    """
    predicates = ["profit < 0"] if request.losses == "lines" else []
    if periods := request.periods:
        date_ranges = (
            f"{_DATE_KEYS[date_role]} BETWEEN {to_date_key(start)} AND {to_date_key(end)}"
            for start, end, _ in periods
        )
        predicates.append(f"({' OR '.join(date_ranges)})")
        years = sorted(
            {
                year
                for start, end, _ in periods
                for year in range(start.year, end.year + 1)
            }
        )
        predicates += (
            [f"order_year IN ({_join_with_commas(map(str, years))})"]
            if date_role == "Placed"
            else []
        )
    from_clause = FACT_ORDER_LINES.name + (
        f"\nWHERE {' AND '.join(predicates)}" if predicates else ""
    )

    metric_columns = [
        name
        for name in required_columns(request.metrics)
        if name not in ("lines", *join_keys)
    ]
    large_dimension_count = sum(
        FACT_ORDER_LINES.references[key].grows for key in join_keys
    )
    if large_dimension_count != 1 or set(request.metrics) & set(DISTINCT_METRICS):
        return _build_select([*join_keys, *metric_columns, "1 AS lines"], from_clause)
    sum_exprs = [f"sum({name}) AS {name}" for name in metric_columns]
    return f"{_build_select([*join_keys, *sum_exprs, 'count(*) AS lines'], from_clause)}\nGROUP BY ALL"


def _build_select(columns: Iterable[str], from_clause: str) -> str:
    return f"SELECT {_join_with_commas(columns)}\nFROM {from_clause}"


def _format_subquery(query: str) -> str:
    return f"(\n{indent(query, '  ')}\n)"


def _join_with_commas(items: Iterable[str]) -> str:
    return ", ".join(items)


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def plain_language_question(
    spark: SparkSession, source: str, question: str = EXAMPLE_QUESTION
) -> DataFrame:
    """Answer a question such as "Which three states had the lowest margin in 2016?"."""
    snapshot = Warehouse.open(spark, source)
    query = translate(snapshot, question)
    snapshot.register_views()
    return spark.sql(query)
