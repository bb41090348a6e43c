"""Every query that has a DuckDB statement must return exactly what the statement does."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from starmart import catalog
from tests.comparing import STATEMENTS, assert_matches_sql

QUERIES = {
    name: job for name, job in catalog.discover_jobs().items() if name in STATEMENTS
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sources):
    """The selected comparisons, started ahead: one alone spends most of its time on planning."""

    def compare(name: str, data: str) -> None:
        session = spark.newSession()
        assert_matches_sql(QUERIES[name](session, sources[data]), name, sources[data])

    selected = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.originalname == test_query_matches_its_statement.__name__
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["medium", "awkward", "empty"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_its_statement(comparisons, name, data):
    comparisons[name, data].result()
