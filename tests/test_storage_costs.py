"""Tests that write and lookup costs scale with the affected data, not table size or history."""

import re
import shutil
from collections import Counter

import pytest

from marketbars.jobs.sma_tables import SmaTables
from marketbars.runtime import SYMBOL_BUCKETS_SETTING
from marketbars.sources import folders, tables
from marketbars.sources.tables import ParquetTable
from tests.compare import assert_same_rows
from tests.made_up import bar, bar_frame, frame

SCHEMA = "part INT, name INT, amount DOUBLE"
# Number of days from 2024 through 2026, excluding the final day.
N_DAYS = 1095


def partitions(files) -> set[tuple[int, ...]]:
    return {tuple(map(int, re.findall(r"=(\d+)/", file))) for file in files}


@pytest.fixture
def backfilled(spark, folder) -> SmaTables:
    sma_tables = SmaTables(spark, folder)
    sma_tables.rebuild(
        bar_frame(spark, [bar(symbol, n, 1) for symbol in "ABC" for n in range(N_DAYS)])
    )
    return sma_tables


@pytest.fixture
def bucket_of(spark) -> dict[str, int]:
    buckets = dict(
        spark.sql("SELECT col1, pmod(hash(col1), 8) FROM VALUES 'A', 'B'").collect()
    )
    assert buckets["A"] != buckets["B"]
    return buckets


def test_new_and_late_bars_scan_only_their_own_year_and_bucket(
    spark, backfilled, bucket_of, monkeypatch
):
    original_scan = backfilled.averages._scan
    scanned_files = set()

    def scan_spy(segments):
        df = original_scan(segments)
        scanned_files.update(file for file in df.inputFiles() if ".replace." in file)
        return df

    monkeypatch.setattr(backfilled.averages, "_scan", scan_spy)
    backfilled.add(bar_frame(spark, [bar("A", N_DAYS, 1), bar("B", 30, 2)]), "day")
    assert partitions(scanned_files) == {
        (20, 2026, bucket_of["A"]),
        (20, 2024, bucket_of["B"]),
    }


def test_lookup_prunes_every_scan_after_upsert(
    spark, backfilled, bucket_of, plan_of, setting
):
    # An existing table keeps its bucket count when the setting changes.
    setting(SYMBOL_BUCKETS_SETTING, 64)
    reopened = SmaTables(spark, backfilled.averages.path.removesuffix("/averages"))
    reopened.add(bar_frame(spark, [bar(symbol, 100, 2) for symbol in "ABC"]), "late")
    result_df = reopened.lookup("A", 50)
    pushed_filters = re.findall(r"PushedFilters: .*", plan_of(result_df))
    assert len(pushed_filters) == 2 and all(
        "EqualTo(symbol,A)" in filters for filters in pushed_filters
    )
    expected_partitions = {(50, year, bucket_of["A"]) for year in (2024, 2025, 2026)}
    assert partitions(result_df.inputFiles()) == expected_partitions
    assert result_df.count() == N_DAYS + 1


def test_appended_days_use_one_scan_and_late_bar_merges_only_affected_partitions(
    spark, backfilled, bucket_of, plan_of, monkeypatch
):
    backfilled.add(
        bar_frame(spark, [bar(symbol, N_DAYS, 1) for symbol in "ABC"]), "day"
    )
    plan = plan_of(backfilled.read())
    assert plan.count("Location:") == 1 and "Exchange" not in plan

    backfilled.add(bar_frame(spark, [bar("A", N_DAYS + 1, 1), bar("B", 30, 2)]), "late")
    original_scan = backfilled.averages._scan
    scan_counts = Counter()

    def scan_spy(segments):
        df = original_scan(segments)
        scan_counts.update(df.inputFiles())
        return df

    monkeypatch.setattr(backfilled.averages, "_scan", scan_spy)
    assert backfilled.read().count() == 3 * (3 * N_DAYS + 5)
    rescanned_files = [file for file, n_scans in scan_counts.items() if n_scans > 1]
    assert partitions(rescanned_files) == {
        (period, 2024, bucket_of["B"]) for period in backfilled.periods
    }
    assert spark.read.parquet(*rescanned_files).filter("action = 'inserted'").isEmpty()


@pytest.mark.parametrize("layout", [None, {"at": "part"}])
def test_mixing_separate_and_inline_revisions_preserves_duplicates_and_nulls(
    spark, folder, monkeypatch, layout
):
    monkeypatch.setattr(tables, "COMPACTION_INTERVAL", 4)
    monkeypatch.setattr(tables, "MIN_SIFTED_BYTES", 0)
    monkeypatch.setattr(tables, "MAX_SIFTED_SHARE", 1)
    expected = [*[(1, 1, 0)] * 2, (None, None, 2), (0, 1, 0), (0, 1, 2)]
    loads = [
        [
            (*row, "inserted")
            for row in [*expected[:2], (None, None, 0), (0, 0, 0), (0, 1, 0)]
        ],
        [(0, 0, None, "deleted")],
        [(None, None, 2, "updated"), (0, 0, 2, "inserted"), (0, 1, 2, None)],
        [],
        [(0, 0, None, "deleted")],
    ]
    for load_index, rows in enumerate(loads):
        key_columns = ["part", "name"]
        separate_revisions = load_index != 1
        table = ParquetTable(
            spark,
            folder,
            SCHEMA,
            key_columns,
            layout,
            revisions_apart=separate_revisions,
        )
        table.upsert(
            frame(spark, rows, f"{SCHEMA}, action STRING"), f"load-{load_index}"
        )
    assert_same_rows(table.read(before="load-4"), [*expected, (0, 0, 2)])
    assert_same_rows(table.read(), expected)


def test_filesystem_calls_per_load_stay_constant_after_1000_loads(
    spark, tmp_path, monkeypatch
):
    table = ParquetTable(spark, str(tmp_path), SCHEMA, ["name"])
    single_row_df = frame(spark, [(0, 0, 0)], SCHEMA)
    original_resolve, calls = folders.resolve, []
    monkeypatch.setattr(
        folders, "resolve", lambda *args: calls.append(args) or original_resolve(*args)
    )

    def count_filesystem_calls(load_name: str) -> int:
        table.replace(single_row_df)
        calls.clear()
        table.upsert(table.read(before=load_name), load_name)
        return len(calls)

    baseline_calls = count_filesystem_calls("early")
    # Simulate the intermediate loads by copying the first journal entry to keep the test fast.
    for load_index in range(2, 1002):
        shutil.copy(
            tmp_path / f"_journal/_{0:010}.json",
            tmp_path / f"_journal/_{load_index:010}.json",
        )
    assert (
        count_filesystem_calls("late") == baseline_calls and len(table.journal) == 1004
    )


def test_partitions_compact_independently_and_load_names_survive_cleanup(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACTION_INTERVAL", 3)
    table = ParquetTable(
        spark, folder, SCHEMA, ["part", "name"], partition_by={"at": "part"}
    )
    base_df = spark.range(40_000).selectExpr(
        "int(id % 2) part", "int(id) name", "sin(id) amount"
    )
    table.replace(base_df, "base")
    for load_index, action in enumerate(
        ["deleted", "inserted", "updated", "updated", "updated"]
    ):
        changes = [(0, 0, load_index, action), (0, 2 + 2 * load_index, None, "deleted")]
        table.upsert(
            frame(spark, changes, f"{SCHEMA}, action STRING"), f"load-{load_index}"
        )

    # Compaction merged the small deltas without rewriting the large base load.
    write_modes = {
        re.search(r"/\d{10}\.(\w+)", file)[1] for file in table.read().inputFiles()
    }
    assert write_modes == {"replace", "upsert"} and len(table.superseded_folders()) == 3
    for path in table.superseded_folders():
        shutil.rmtree(path)
    assert table.has("load-0") and not table.upsert(base_df, "load-0")
    expected_df = base_df.filter("part = 1 OR name > 10").union(
        frame(spark, [(0, 0, 4)], SCHEMA)
    )
    assert_same_rows(table.read(), expected_df)
