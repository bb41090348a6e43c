"""Test the column profile against statistics computed in plain Python."""

from __future__ import annotations

from collections import Counter

import pytest

from starmart.model import STAR_TABLES
from starmart.quality.profile import star_column_profile
from tests.comparing import collect_sorted_rows
from tests.rows import read_rows
from tests.traffic import (
    get_physical_plan,
    find_shuffle_inputs,
    write_minimal_star_source,
)


def profile(values: list) -> tuple:
    if not values:
        return 0, 0, None, None, None, 0
    counts = Counter(values)
    mode = min(counts, key=lambda value: (-counts[value], value))
    formatted_values = (
        str(v).lower() if isinstance(v, bool) else str(v)
        for v in (min(counts), max(counts), mode)
    )
    return len(values), len(counts), *formatted_values, counts[mode]


@pytest.mark.parametrize("data", ["medium", "awkward", "empty"])
def test_each_column_is_profiled_by_data_type(spark, sources, data):
    rows_by_table = {table: read_rows(sources[data], table) for table in STAR_TABLES}
    assert collect_sorted_rows(star_column_profile(spark, sources[data])) == sorted(
        (table.name, col_name, *profile([row[col_name] for row in rows]))
        for table, rows in rows_by_table.items()
        for col_name in table.columns
    )


def test_large_table_columns_are_profiled_in_separate_shuffles(
    spark, tmp_path, monkeypatch
):
    """The star schema's 55 cells are split into six groups of at most ten."""
    source = write_minimal_star_source(tmp_path)
    single_shuffle_df = star_column_profile(spark, source)
    monkeypatch.setattr("starmart.quality.profile._SHARED_CELLS", 10)
    multi_shuffle_df = star_column_profile(spark, source)
    assert (
        len(
            find_shuffle_inputs(
                [get_physical_plan(single_shuffle_df)], "number", "text"
            )
        )
        == 1
    )
    assert (
        len(
            find_shuffle_inputs([get_physical_plan(multi_shuffle_df)], "number", "text")
        )
        == 6
    )
    assert collect_sorted_rows(multi_shuffle_df) == collect_sorted_rows(
        single_shuffle_df
    )
