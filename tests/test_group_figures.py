"""Tests for per-group aggregates, compared with the equivalent window function."""

import pytest
from pyspark.sql import functions as F

from marketbars.operators import joins
from marketbars.operators.joins import with_group_aggregates
from marketbars.runtime import GROUP_ROWS_SETTING


@pytest.fixture
def rows(spark, setting):
    """Return skewed data: half the rows have key 0, a few a null key, the rest small groups."""
    setting(GROUP_ROWS_SETTING, 50)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    key_expr = "CASE WHEN id < 3000 THEN 0 WHEN id < 5990 THEN id DIV 7 END AS key"
    return spark.range(6000).selectExpr(key_expr, "id")


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_group_aggregates_match_window_function(rows, monkeypatch, max_broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    result_df = with_group_aggregates(
        rows, ["key"], having="least % 2 = 0", least=F.min("id")
    )
    windowed_df = rows.dropna().selectExpr(
        "*", "min(id) OVER (PARTITION BY key) AS least"
    )
    assert sorted(result_df.collect()) == sorted(
        windowed_df.filter("least % 2 = 0").collect()
    )


def test_skewed_group_is_spread_across_partitions(rows, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    result_df = with_group_aggregates(rows, ["key"], least=F.min("id"))
    partition_sizes_df = result_df.groupBy(F.spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 1500


def test_empty_input_returns_no_rows(rows):
    assert (
        with_group_aggregates(
            rows.filter("false"), ["key"], least=F.min("id")
        ).collect()
        == []
    )
