"""Tests that moving-average optimizations preserve results and avoid expensive operations."""

import math
from random import Random

import pytest
from pyspark.sql import Window

from marketbars.jobs.sma_tables import SmaTables
from marketbars.operators import joins
from marketbars.operators.messages import message_bars
from marketbars.operators.moving_averages import moving_averages, unpivot_periods
from marketbars.operators.revisions import averages_between
from marketbars.operators.series import Series
from marketbars.operators.trailing import batched_means, trailing_means
from marketbars.runtime import GROUP_ROWS_SETTING
from marketbars.schema import BAR_FIELDS
from marketbars.sources import tables
from marketbars.streaming.settled_averages import SettledAverages
from tests.compare import assert_same_rows
from tests.made_up import bar, bar_frame, day, frame, message_frame


@pytest.fixture
def only_small_lookups(monkeypatch):
    """Fail if bars are shuffled for a join, which happens when a lookup exceeds ten rows."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(
        joins, "_salted_join", lambda *_: pytest.fail("the bars were shuffled")
    )


def test_batched_means_exactly_match_window_means(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    rng = Random(0)
    extreme_prices = {3: math.inf, 9: -math.inf, 30: 1e300}
    bars = [
        bar(symbol, n, extreme_prices.get(n, rng.random()), rng.getrandbits(62))
        for symbol, length in {"A": 450, "B": 5, "C": 201}.items()
        for n in range(length)
    ]
    args = (
        bar_frame(spark, bars),
        Window.partitionBy("symbol").orderBy("trade_date"),
        [1, 73, 200],
    )
    result_dfs = (batched_means(*args), trailing_means(*args))
    batched, windowed = (sorted(map(repr, df.collect())) for df in result_dfs)
    assert batched == windowed


def test_deadline_lookup_is_limited_to_skewed_symbols(
    spark, folder, setting, only_small_lookups
):
    setting(GROUP_ROWS_SETTING, 30)
    accepted_bars = [bar("CALM", n, 1) for n in range(20)] + [
        bar("BUSY", n // 10, n) for n in range(40)
    ]
    accepted_bars += [bar("CALM", 18, 2), bar("BUSY", 2, 99)]
    input_bars = [
        *accepted_bars,
        accepted_bars[-1],
        accepted_bars[-2],
        bar("CALM", 17, 2),
        bar("BUSY", 1, 99),
    ]
    job = SettledAverages(spark, folder)
    job._advance(message_bars(message_frame(spark, input_bars)), "batch")
    job.finish()
    assert_same_rows(job.read().select(*BAR_FIELDS), accepted_bars)


def test_incremental_load_looks_up_stored_bars_by_month_range(
    spark, folder, only_small_lookups
):
    existing_bars = [
        bar(symbol, 7 * week, week) for symbol in "AB" for week in range(150)
    ]
    late_bars = [bar(symbol, n, 1) for symbol in "AB" for n in (150, 900)]
    sma_tables = SmaTables(spark, folder, [20])
    sma_tables.rebuild(bar_frame(spark, existing_bars))
    sma_tables.add(bar_frame(spark, late_bars), "late")
    recomputed_df = moving_averages(
        Series.of(bar_frame(spark, existing_bars + late_bars)), [20]
    ).rows()
    assert_same_rows(sma_tables.read(), unpivot_periods(recomputed_df, [20]))


def test_large_table_merges_only_rows_affected_by_upserts(
    spark, folder, monkeypatch, plan_of
):
    monkeypatch.setattr(tables, "MIN_SIFTED_BYTES", 0)
    monkeypatch.setattr(tables, "MAX_SIFTED_SHARE", 1)
    schema = "a INT, b INT, amount INT"
    table = tables.ParquetTable(spark, folder, schema, ["a", "b"])
    # The first two keys hash to the same value.
    table.replace(
        frame(spark, [(1, None, 0), (None, 1, 0), (2, 2, 0), (3, 3, 0)], schema)
    )
    changes = [(1, None, 5, "updated"), (2, 2, None, "deleted"), (4, 4, 6, "inserted")]
    table.upsert(frame(spark, changes, f"{schema}, action STRING"))
    assert "BroadcastHashJoin LeftSemi" in plan_of(table.read())
    assert_same_rows(table.read(), [(1, None, 5), (None, 1, 0), (3, 3, 0), (4, 4, 6)])


def test_date_range_avoids_shuffle_join_and_keeps_full_lookback_with_duplicates(
    spark, only_small_lookups
):
    bars_df = bar_frame(
        spark, [bar(symbol, n, n) for symbol in "AB" for n in range(500)] * 3
    )
    averages_df = moving_averages(Series.of(bars_df), [200]).rows()
    expected_df = averages_df.filter(averages_df.trade_date.between(day(400), day(450)))
    assert_same_rows(averages_between(bars_df, day(400), day(450), [200]), expected_df)
