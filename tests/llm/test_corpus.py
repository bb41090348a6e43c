"""Tests for skewed joins, where a third of the rows share one join key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.llm.corpus import spread_join
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_key_is_spread_across_partitions_without_aqe(
    spark, settings, like_a_cluster, how
):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "24"}
    )
    skewed_key = 1 if how == "left_anti" else 2
    bucket_expr = (
        f"CASE WHEN id % 3 = 0 THEN {skewed_key} WHEN id > 5 THEN id END AS bucket"
    )
    skewed_df = spark.range(9000).selectExpr("id", "0L AS variant", bucket_expr)
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS bucket", "-id AS value")

    joined_df = spread_join(skewed_df, lookup_df, "bucket", how)
    assert sorted(joined_df.collect(), key=str) == sorted(
        skewed_df.join(lookup_df, "bucket", how).collect(), key=str
    )
    partition_sizes = collect_sorted_rows(
        joined_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < (1000,)
