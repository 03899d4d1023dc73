"""Tests for batch job output after an initial run, a rerun and a failure."""

import math
import uuid
from random import Random

import pytest

from marketbars.jobs.csv_loads import backfill_sma_tables, build_stock_reports
from marketbars.jobs.current_bars import CurrentBars
from marketbars.jobs.file_rewrites import FileAverages
from marketbars.jobs.sma_tables import SmaTables
from marketbars.jobs.stock_report import StockReport
from marketbars.jobs.stock_table import StockTable
from marketbars.operators.moving_averages import moving_averages, unpivot_periods
from marketbars.operators.series import Series
from marketbars.schema import FILE_FIELDS
from marketbars.sources.buckets import Buckets
from tests.compare import assert_same_rows
from tests.made_up import bar, bar_frame, csv_file, day, frame, message_frame

HISTORY = [
    *(bar("A", number, 10 + number % 17) for number in range(1500)),
    *(bar("B", number * 9, number + 1) for number in range(230)),
]


def full_rebuild(spark, bars):
    return unpivot_periods(moving_averages(Series.of(bar_frame(spark, bars))).rows())


def fail(*_):
    raise RuntimeError("stopped for the test")


def test_incremental_loads_of_late_bars_match_full_rebuild(spark, folder):
    late_bars = [HISTORY[0], HISTORY[700], HISTORY[1499], HISTORY[1510]]
    later_bars = [*Random(0).sample(HISTORY, 40), bar("NEW", 0, 1), bar("A", 300, 99)]
    tables = SmaTables(spark, folder)
    tables.rebuild(
        bar_frame(spark, set(HISTORY) - set(late_bars) - set(later_bars[:20]))
    )
    for load_name, bars in (
        ("late", late_bars),
        ("later", later_bars),
        ("later", later_bars),
        ("again", late_bars + later_bars),
    ):
        tables.add(bar_frame(spark, bars), load_name)
    assert_same_rows(tables.read(), full_rebuild(spark, HISTORY + later_bars))
    assert tables.changes("again").isEmpty()


def test_retry_completes_load_that_failed_between_table_writes(
    spark, folder, monkeypatch
):
    tables = SmaTables(spark, folder)
    tables.rebuild(bar_frame(spark, HISTORY[1:]))
    monkeypatch.setattr(tables.counts, "upsert", fail)
    with pytest.raises(RuntimeError, match="stopped"):
        tables.add(bar_frame(spark, HISTORY[:1]), "load")
    with pytest.raises(RuntimeError, match="run it again first"):
        SmaTables(spark, folder).add(bar_frame(spark, HISTORY[:1]), "another")
    SmaTables(spark, folder).add(bar_frame(spark, HISTORY[:1]), "load")
    assert_same_rows(tables.read(), full_rebuild(spark, HISTORY))


def test_rebuild_range_overwrites_only_that_range(spark, folder):
    stale_bars = [*HISTORY[::2], bar("GONE", 1000, 5)]
    tables = SmaTables(spark, folder)
    tables.rebuild(bar_frame(spark, stale_bars))
    for load_name in ("first", "second"):
        tables.rebuild_range(bar_frame(spark, HISTORY), day(990), day(1900), load_name)
    in_range = f"trade_date BETWEEN '{day(990)}' AND '{day(1900)}'"
    assert_same_rows(
        tables.read().filter(in_range), full_rebuild(spark, HISTORY).filter(in_range)
    )
    out_of_range = f"NOT {in_range}"
    assert_same_rows(
        tables.read().filter(out_of_range),
        full_rebuild(spark, stale_bars).filter(out_of_range),
    )
    (total_bars,) = tables.counts.read().selectExpr("sum(n_bars)").first()
    assert total_bars == tables.read_period(20).count()


def test_lookup_matches_symbol_literally_and_rejects_invalid_arguments(spark, folder):
    tables = SmaTables(spark, folder)
    tables.rebuild(
        bar_frame(spark, [bar(symbol, 0, 1) for symbol in ("A", "a", "A ", "", "O'K")])
    )
    row_counts = {
        symbol: tables.lookup(symbol, 20).count()
        for symbol in ("A", "", "O'K", "' OR ''='", "%")
    }
    assert row_counts == {"A": 1, "": 1, "O'K": 1, "' OR ''='": 0, "%": 0}
    with pytest.raises(ValueError, match="name is required"):
        tables.lookup(None, 20)
    with pytest.raises(ValueError, match="period"):
        tables.lookup("A", 21)


def test_incremental_report_refresh_matches_full_rebuild(spark, folder):
    refreshed = StockReport(spark, f"{folder}/a")
    rebuilt = StockReport(spark, f"{folder}/b")
    new_bars = [
        *HISTORY[::50],
        HISTORY[3]._replace(close=math.nan),
        bar("NEW", 0, 1)._replace(low=None),
    ]
    refreshed.rebuild(bar_frame(spark, HISTORY))
    for _ in range(2):
        refreshed.add(bar_frame(spark, new_bars), "load")
    rebuilt.rebuild(bar_frame(spark, HISTORY + new_bars))
    assert_same_rows(refreshed.read(), rebuilt.read())


def test_stock_table_reload_preserves_existing_ids(spark, folder):
    table = StockTable(spark, f"market_{uuid.uuid4().hex}", folder)
    initial_bars = [
        bar("M", 0, 123_456.75, 2**40),
        bar("𝒳" * 20, 0, 1),
        bar("X" * 20 + " ", 0, 1),
    ]
    table.load(bar_frame(spark, initial_bars))
    initial_rows = table.read().collect()
    table.load(bar_frame(spark, [*initial_bars, bar("A", 0, 1)]))
    assert_same_rows(table.read(), [*initial_rows, (3, *bar("A", 0, 1))])
    assert_same_rows(table.rejects(), initial_bars[2:])


def test_csv_loads_are_idempotent(spark, tmp_path):
    (tmp_path / "in/bucket").mkdir(parents=True)
    (tmp_path / "in/bucket/bars.csv").write_bytes(csv_file(HISTORY[:30]))
    buckets = Buckets(spark, str(tmp_path / "in"))
    for _ in range(2):
        tables = backfill_sma_tables(buckets, str(tmp_path / "averages"))
        report = build_stock_reports(buckets, str(tmp_path / "reports"))
    assert_same_rows(tables.read(), full_rebuild(spark, HISTORY[:30]))
    assert [
        row.n_rows for row in report.read().filter("level = 'YEARLY'").collect()
    ] == [30]


def test_topic_merge_is_idempotent(spark, folder):
    table = CurrentBars(spark, folder)
    messages_df = message_frame(spark, [bar("A", 0, 1), bar("A", 0, 2), bar("A", 1, 3)])
    for load_name in ("first", "second"):
        table.merge(messages_df, load_name)
    expected = [(*bar("A", 0, 2), "unchanged"), (*bar("A", 1, 3), "unchanged")]
    assert_same_rows(table.with_actions("second"), expected)


def test_applying_file_rewrites_matches_full_rebuild(spark, tmp_path):
    (bucket_dir := tmp_path / "in/b").mkdir(parents=True)
    buckets = Buckets(spark, str(tmp_path / "in"))
    job = FileAverages(spark, str(tmp_path / "out"))
    (bucket_dir / "rewritten.csv").write_bytes(csv_file(HISTORY))
    (bucket_dir / "copy.csv").write_bytes(csv_file(HISTORY[400:410]))
    job.rebuild(buckets)

    # Delete more consecutive bars than the longest moving average window covers.
    remaining_bars = [
        *HISTORY[:300],
        *HISTORY[700:1500],
        *HISTORY[1535:],
        bar("A", 1200, 99),
    ]
    (bucket_dir / "rewritten.csv").write_bytes(csv_file(remaining_bars))
    for load_name in ("first", "first", "again"):
        job.apply(
            buckets, frame(spark, [("b", "rewritten.csv")], FILE_FIELDS), load_name
        )
    assert_same_rows(
        job.tables.read(), full_rebuild(spark, remaining_bars + HISTORY[400:410])
    )
    assert job.tables.changes("again").isEmpty()
    assert (
        job.tables.counts.read().selectExpr("sum(n_bars)").first()[0]
        == len(remaining_bars) + 10
    )
