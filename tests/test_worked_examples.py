"""Test small hand-computed cases. All notifications and files, valid or not, are synthetic."""

import math
from datetime import UTC, datetime

from marketbars.operators import calendar_reports, notifications, price_events, quality
from marketbars.operators.csv_rows import split_into_chunks, parse_typed_rows
from marketbars.operators.indicators import find_volume_spikes, volatility_bands
from marketbars.operators.series import Series
from marketbars.operators.trends import find_crossovers, find_streaks
from marketbars.schema import BAR_FIELDS
from tests.compare import assert_same_rows
from tests.made_up import (
    bar,
    bar_frame,
    body,
    csv_file,
    day,
    frame,
    notice_frame,
    record,
)


def loaded_bar_frame(spark, bars):
    return bar_frame(spark, bars).selectExpr("*", "0 AS bar_id", "now() AS loaded_at")


def series_from_closes(spark, *closes) -> Series:
    return Series.of(
        bar_frame(spark, [bar("A", n, close) for n, close in enumerate(closes)])
    )


def test_invalid_record_is_rejected_without_affecting_valid_records(spark):
    missing_key_record = {"eventName": "ObjectCreated:Put"}
    delete_record = {"eventName": "ObjectRemoved:Delete"}
    bodies = {
        "mixed": body(
            None,
            record("a b+c.CSV"),
            missing_key_record,
            delete_record,
            record("chart.jpg"),
        ),
        "cut": body(record("lost.csv"))[:-1],
        "test": '{"Event": "test"}',
    }
    notifications_df = notice_frame(spark, bodies)
    assert_same_rows(
        notifications.build_file_manifest(notifications_df), [("prices", "a b+c.CSV")]
    )
    assert set(
        notifications.extract_rejects(notifications_df).drop("body").collect()
    ) == {
        ("mixed", 0, "no_event_name"),
        ("mixed", 2, "no_key"),
        ("cut", None, "malformed_json"),
        ("test", None, "no_records"),
    }


def test_event_time_without_offset_defaults_to_utc(spark):
    times = [
        "2024-03-01T12:00:00.000Z",
        "2024-03-01T14:00+02:00",
        "2024-03-01T12:00:00",
        "now",
    ]
    notification = body(*({"eventTime": time} for time in times))
    records_df = notifications.extract_records(notice_frame(spark, {"n": notification}))
    noon = datetime(2024, 3, 1, 12, tzinfo=UTC)
    assert_same_rows(
        records_df.select("event_time"), [(noon,), (noon,), (noon,), (None,)]
    )


def test_large_object_is_chunked_at_line_boundaries(spark):
    bars = [bar("𝒳" * n, n, n) for n in range(1, 30)]
    objects_df = frame(
        spark, [(None, csv_file(bars))], "symbol_tag STRING, content BINARY"
    )
    chunks_df = split_into_chunks(objects_df, piece_bytes=100)
    assert chunks_df.count() > 10
    assert_same_rows(parse_typed_rows(chunks_df).select(*BAR_FIELDS), bars)


def test_calendar_averages_split_weeks_by_month_and_weight_by_bar_count(spark):
    bars = [bar("A", 29, 1), bar("B", 30, 2), bar("A", 31, 9), bar("B", 31, math.nan)]
    report_df = calendar_reports.calendar_averages(bar_frame(spark, bars))
    assert set(report_df.select("level", "month", "week", "avg_close").collect()) == {
        ("YEARLY", None, None, 4.0),
        ("QUARTERLY", None, None, 4.0),
        ("MONTHLY", 1, None, 1.5),
        ("MONTHLY", 2, None, 9.0),
        ("WEEKLY", 1, 4, 1.5),
        ("WEEKLY", 2, 4, 9.0),
    }


def test_bar_on_non_trading_day_does_not_split_gap(spark):
    trading_days_df = frame(
        spark, [(day(n),) for n in (0, 1, 3, 4, 5, 6, 7)], "trade_date DATE"
    )
    bars = [
        *(bar("A", day_offset, 1) for day_offset in (0, 2, 4, 6)),
        bar("A", 5, math.nan),
    ]
    gaps_df = quality.find_gaps(bar_frame(spark, bars), trading_days_df)
    assert_same_rows(gaps_df, [("A", day(1), day(3), 2), ("A", day(5), day(5), 1)])


def test_detects_stock_split_and_ignores_tenfold_price_spike(spark):
    unadjusted_closes = [8.0, 8.0, 80.0, 8.0, 8.0, 2.0, 2.0, 2.0]
    bars = [
        bar("A", n, 4)._replace(close=close)
        for n, close in enumerate(unadjusted_closes)
    ]
    assert_same_rows(
        price_events.detect_stock_splits(loaded_bar_frame(spark, bars)),
        [("A", day(5), 2.0, 4.0, True)],
    )


def test_stock_split_on_second_or_latest_day_is_unconfirmed(spark):
    unadjusted_closes = [8.0, 4.0, 4.0, 4.0, 1.0]
    bars = [
        bar("A", n, 1)._replace(close=close)
        for n, close in enumerate(unadjusted_closes)
    ]
    expected = [("A", day(1), 4.0, 2.0, False), ("A", day(4), 1.0, 4.0, False)]
    assert_same_rows(
        price_events.detect_stock_splits(loaded_bar_frame(spark, bars)), expected
    )


def test_detects_stale_prices_regardless_of_volume(spark):
    bars = [bar("A", n, close, volume=n) for n, close in enumerate([1, 1, 2, 2, 2, 1])]
    stale_runs_df = price_events.find_stale_price_runs(
        loaded_bar_frame(spark, bars), min_days=3
    )
    assert_same_rows(stale_runs_df, [("A", day(2), day(4), 3, 2.0)])


def test_no_crossover_when_averages_touch_without_crossing(spark):
    crossovers_df = find_crossovers(
        series_from_closes(spark, 1, 2, 2, 2, 3, 3, 3, 1, 0, 4), fast=1, slow=2
    )
    assert_same_rows(
        crossovers_df.select("bar_no", "direction"), [(8, "down"), (10, "up")]
    )


def test_finds_single_bar_and_ongoing_streaks(spark):
    assert set(
        find_streaks(series_from_closes(spark, 1, 2, 3, 3, 4, 1, 5), period=2).collect()
    ) == {
        ("A", 1, day(1), day(2), 2, False),
        ("A", 2, day(4), day(4), 1, False),
        ("A", 3, day(6), day(6), 1, True),
    }


def test_volume_spike_must_exceed_three_times_mean_volume(spark):
    base_volume = 2**60 + 1
    bars = [
        bar(symbol, day_offset, 1, base_volume)
        for symbol in "AB"
        for day_offset in range(20)
    ]
    bars += [bar("A", 20, 1, 3 * base_volume), bar("B", 20, 1, 3 * base_volume + 1)]
    spikes_df = find_volume_spikes(Series.of(bar_frame(spark, bars)))
    assert_same_rows(spikes_df.select("symbol", "bar_no"), [("B", 21)])


def test_constant_closes_produce_zero_width_bands(spark):
    (last_row,) = (
        volatility_bands(series_from_closes(spark, *[0.1] * 20)).dropna().collect()
    )
    assert last_row.lower_band == last_row.close_sma_20 == last_row.upper_band
