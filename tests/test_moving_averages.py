"""Tests for moving averages on synthetic histories, in one task and split across many."""

import json
import math
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from marketbars.operators.moving_averages import moving_averages
from marketbars.operators.series import Series
from marketbars.operators.trailing import trailing_sums
from marketbars.runtime import GROUP_ROWS_SETTING
from tests.made_up import bar, bar_frame


@pytest.fixture(params=[50_000, 30], ids=["whole", "split"])
def series_of(request, spark, setting):
    setting(GROUP_ROWS_SETTING, request.param)
    return lambda bars: Series.of(bar_frame(spark, Random(0).sample(bars, len(bars))))


def means_by_close(series: Series, **options) -> dict:
    sma_df = (
        moving_averages(series, [20], ["close"], **options)
        .rows()
        .filter("symbol = 'A'")
    )
    return dict(sma_df.select("close", "close_sma_20").collect())


def test_sma_window_is_row_based_and_null_during_warmup(series_of):
    increasing_bars = [bar("A", 3 * close, close) for close in range(1, 61)]
    noise_bars = [
        bar("B", 5, 999),
        increasing_bars[7],
        increasing_bars[8]._replace(open=None, close=500.0),
    ]
    series = series_of(increasing_bars + noise_bars)
    assert means_by_close(series) == {
        n: n - 9.5 if n >= 20 else None for n in range(1, 61)
    }
    inclusive_means = means_by_close(series, inclusive=True)
    assert inclusive_means == {n: n - 10 if n >= 21 else None for n in range(1, 61)}


def test_extreme_value_does_not_affect_sma_after_leaving_window(series_of):
    closes = [math.inf, 1e300, *range(3, 61)]
    means = means_by_close(
        series_of([bar("A", n, close) for n, close in enumerate(closes)])
    )
    assert (means[20], means[21], means[22]) == (math.inf, 1e300 / 20, 12.5)


def test_trailing_sums_match_brute_force_for_any_window_size(spark):
    window_sizes = [1, 2, 9, 10, 11, 49, 73, 250, 321]
    window = Window.partitionBy(F.col("id") % 2).orderBy("id")
    sums_df = trailing_sums(
        spark.range(900), window, {"x": F.col("id") * F.col("id")}, window_sizes
    )
    for row in sums_df.collect():
        trailing_ids = range(row.id, -1, -2)
        for size in window_sizes:
            expected = (
                sum(n * n for n in trailing_ids[:size])
                if len(trailing_ids) >= size
                else None
            )
            assert row[f"x_sum_{size}"] == expected


def test_periods_must_be_positive(series_of):
    with pytest.raises(ValueError, match="positive"):
        moving_averages(series_of([bar("A", 0, 1)]), [0])
