"""Tests that live lookups sort only skewed symbols, read counts once and handle edge cases.

All stocks, prices and requests are synthetic.
"""

import threading

import pytest

from marketbars.operators import point_in_time
from marketbars.operators.numbering import number_rows
from marketbars.runtime import GROUP_ROWS_SETTING, union_all
from marketbars.schema import BAR_SCHEMA
from marketbars.streaming.live_lookups import LiveLookups
from tests.compare import assert_same_rows
from tests.made_up import bar, day, frame


@pytest.fixture
def service(spark, folder) -> LiveLookups:
    return LiveLookups(spark, folder)


def batch(spark, timestamped_bars, requests):
    bars_df = frame(
        spark,
        [(*row, time) for row, time in timestamped_bars],
        f"{BAR_SCHEMA}, time BIGINT",
    )
    request_schema = (
        "request_id BIGINT, period INT, status INT, symbol STRING, time BIGINT"
    )
    return union_all([bars_df, frame(spark, requests, request_schema)])


def test_only_symbols_with_many_bars_or_requests_get_row_numbers(
    spark, service, setting, monkeypatch
):
    setting(GROUP_ROWS_SETTING, 30)
    numbered_symbols = set()

    def number_rows_spy(df, *args):
        numbered_symbols.update(row.symbol for row in df.collect())
        return number_rows(df, *args)

    monkeypatch.setattr(point_in_time, "number_rows", number_rows_spy)
    bar_counts = {"BUSY": 100, "CALM": 25, "LIKED": 25, "UNASKED": 100}
    bars = [
        (bar(symbol, n, n), n)
        for symbol, n_bars in bar_counts.items()
        for n in range(n_bars)
    ]
    lookups = [("BUSY", 19), ("BUSY", 70), ("CALM", 22), *[("LIKED", 20)] * 40]
    requests = [
        (request_id, 20, 200, *lookup) for request_id, lookup in enumerate(lookups)
    ]
    service._advance(batch(spark, bars, requests), "batch")
    expected = [
        (request_id, 20, 200, n + 1, day(n), n - 9.5)
        for request_id, (_, n) in enumerate(lookups)
    ]
    assert_same_rows(service.read(), expected)
    assert numbered_symbols == {"BUSY", "LIKED"}


def test_evicted_bar_counts_are_read_once_and_not_concurrently_with_write(
    spark, service, monkeypatch
):
    original_read = service.spent.read
    reader_threads = []

    def read_spy(**options):
        reader_threads.append(threading.current_thread())
        return original_read(**options)

    monkeypatch.setattr(service.spent, "read", read_spy)
    bars = [(bar("A", n // 7, n), n) for n in range(230)]
    service._advance(batch(spark, bars, [(1, 200, 200, "A", 209)]), "batch")
    assert_same_rows(service.read(), [(1, 200, 200, 210, day(29), 109.5)])
    assert_same_rows(original_read(), [("A", 10)])
    assert_same_rows(service.held.read(), [(*row, time) for row, time in bars[10:]])
    assert reader_threads == [threading.current_thread()]


def test_handles_nulls_duplicate_ids_and_empty_batch(spark, service):
    bars = [(bar("A", 0, 1), None), *[(bar("A", 1, 1), 1)] * 2, (bar(None, 2, 1), 9)]
    requests = [
        *[(1, 20, 200, "A", 1)] * 2,
        (2, 20, 400, None, 2),
        (3, None, 404, "A", 2),
        (4, 20, 200, "", 2),
        (5, 20, 200, "A", None),
        (None, 20, 200, "A", 3),
        (6, 20, 200, "A", 9),
    ]
    service._advance(batch(spark, bars, requests), "odd")
    service._advance(batch(spark, [], []), "empty")
    service.finish()
    # Duplicate requests join to each other's responses, and a bar with a null time is not retained.
    expected = [
        *[(1, 20, 200, 2, day(1), None)] * 4,
        (2, 20, 400, None, None, None),
        (3, None, 404, None, None, None),
        (4, 20, 200, 0, None, None),
        (6, 20, 200, 1, day(1), None),
    ]
    assert_same_rows(service.read(), expected)
