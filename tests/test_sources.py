"""Tests for tables, topics, buckets, databases and the shared folder."""

from pathlib import Path

import pytest

from marketbars import runtime
from marketbars.operators.csv_rows import parse_text_rows, parse_typed_rows
from marketbars.schema import BAR_FIELDS, FILE_FIELDS
from marketbars.sources import file_io, tables
from marketbars.sources.buckets import Buckets
from marketbars.sources.database import Database, embedded_database, session_database
from marketbars.sources.tables import ParquetTable
from marketbars.sources.topics import (
    FolderTopic,
    as_text,
    from_kafka_records,
    open_topic,
)
from tests.compare import assert_same_rows
from tests.made_up import START, bar, csv_file, frame


@pytest.fixture
def table(spark, folder) -> ParquetTable:
    return ParquetTable(spark, folder, "name STRING, amount INT", ["name"])


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, values, "name STRING, amount INT")


def test_named_append_is_idempotent(table, rows):
    assert_same_rows(table.read(), [])
    assert table.append(rows(("a", 1)), "first")
    assert not table.append(rows(("a", 1)), "first")
    assert table.append(rows(("b", 2)), "second")
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])
    assert_same_rows(table.read(before="second"), [("a", 1)])
    with pytest.raises(ValueError, match="name"):
        table.append(rows(), "../elsewhere")


def test_upsert_handles_updates_deletes_reinserts_and_null_keys(spark, table, rows):
    table.replace(rows(("a", 1), ("b", 2), (None, 3)))
    changes = [("a", None, "deleted"), (None, 30, "updated"), ("c", 4, "inserted")]
    table.upsert(frame(spark, changes, "name STRING, amount INT, action STRING"))
    assert_same_rows(table.read(), [("b", 2), (None, 30), ("c", 4)])
    table.upsert(rows(("a", 5)))
    assert_same_rows(table.read(), [("a", 5), ("b", 2), (None, 30), ("c", 4)])


def test_failed_load_is_not_visible_and_can_be_retried(spark, table, rows):
    table.append(rows(("a", 1)))
    amount_expr = "int(IF(id < 7, id, raise_error('stop'))) AS amount"
    failing_df = spark.range(8).selectExpr("'a' AS name", amount_expr)
    with pytest.raises(Exception, match="stop"):
        table.upsert(failing_df, "load")
    assert_same_rows(table.read(), [("a", 1)])
    assert table.upsert(rows(("a", 2)), "load")
    assert_same_rows(table.read(), [("a", 2)])


def test_compaction_preserves_rows_and_keeps_last_load_idempotent(
    table, rows, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACTION_INTERVAL", 2)
    for load_index in range(5):
        table.upsert(
            rows(("a", load_index), (f"n{load_index}", 0)), f"load-{load_index}"
        )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert not table.upsert(rows(("a", -1)), "load-4")
    assert table.read().filter("name = 'a'").collect() == [("a", 4)]
    previous_snapshot_df = table.read(before="load-4")
    assert previous_snapshot_df.filter("name = 'a'").collect() == [("a", 3)]
    superseded = {Path(path).name for path in table.superseded_folders()}
    assert len(superseded) == 3
    assert not superseded & {
        Path(file).parent.name for file in previous_snapshot_df.inputFiles()
    }


def test_folder_topic_publishes_named_load_once(spark, folder):
    topic = open_topic(spark, folder)
    messages_df = frame(
        spark, [("É", "{}"), (None, None)], "message_key STRING, payload STRING"
    )
    for _ in range(2):
        topic.publish(messages_df, "load")
    assert isinstance(topic, FolderTopic)
    assert dict(topic.read().dtypes)["payload"] == "binary"
    assert_same_rows(as_text(topic.read()), messages_df)


def test_kafka_topic_reads_from_earliest_offset_with_unique_ids(spark):
    topic = open_topic(
        spark, "kafka://one:9092,two:9092/bars", {"maxOffsetsPerTrigger": "9"}
    )
    assert topic.read_options.items() >= {
        ("kafka.bootstrap.servers", "one:9092,two:9092"),
        ("subscribe", "bars"),
        ("startingOffsets", "earliest"),
        ("maxOffsetsPerTrigger", "9"),
    }
    records = [
        (None, b"", partition, offset, START)
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    schema = (
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )
    messages_df = from_kafka_records(frame(spark, records, schema))
    assert messages_df.select("message_id").distinct().count() == 4
    with pytest.raises(ValueError, match="kafka://"):
        open_topic(spark, "kafka://one:9092")


def write_file(root: Path, relative_path: str, content: bytes) -> None:
    (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
    (root / relative_path).write_bytes(content)


@pytest.mark.parametrize("piece_bytes", [1, 7, 51, 52, 1000])
def test_each_line_is_read_once_for_any_split_size(spark, tmp_path, piece_bytes):
    bars = [bar("É" * number, number, number) for number in range(1, 12)]
    write_file(tmp_path, "b/unix.csv", csv_file(bars))
    write_file(
        tmp_path,
        "b/windows.csv",
        b"\xef\xbb\xbf" + csv_file(bars).replace(b"\n", b"\r\n").strip(),
    )
    splits = Buckets(spark, str(tmp_path), piece_bytes=piece_bytes).all_pieces()
    assert_same_rows(parse_typed_rows(splits).select(*BAR_FIELDS), bars * 2)


def test_directory_tree_is_read_with_tags_and_default_symbol(spark, tmp_path):
    csv_without_symbol = b"Date,Close\n2024-01-02,5\n"
    write_file(tmp_path, "b/year=2024/a b+c%20.CSV", csv_without_symbol)
    write_file(tmp_path, "b/deep/er/tagged.csv", csv_without_symbol)
    write_file(tmp_path, "b/chart.jpg", csv_without_symbol)
    write_file(tmp_path, "loose.csv", csv_file([bar("OWN", 0, 1)]))
    tags_df = frame(
        spark, [("b", "deep/er/tagged.csv", "TAG")], f"{FILE_FIELDS}, symbol_tag STRING"
    )
    parsed_df = parse_text_rows(
        Buckets(spark, str(tmp_path), tags_df, "DEFAULT").all_pieces()
    )
    assert set(parsed_df.select("bucket", "object_key", "symbol").collect()) == {
        ("b", "year=2024/a b+c%20.CSV", "DEFAULT"),
        ("b", "deep/er/tagged.csv", "TAG"),
        (None, "loose.csv", "OWN"),
    }


def test_recursive_listing_is_complete_when_split_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_io, "FOLDERS_PER_TASK", 1)
    keys = {f"{a}/_{b}/.{c}/x.csv" for a in "abc" for b in "de" for c in "fg"}
    for key in keys:
        write_file(tmp_path, f"b/{key}", b"x")
    listed_files = Buckets(spark, str(tmp_path)).csv_files().collect()
    assert sorted(file.object_key for file in listed_files) == sorted(keys)
    with pytest.raises(FileNotFoundError):
        Buckets(spark, str(tmp_path / "nowhere")).csv_files()


def test_file_lookup_prevents_path_traversal(spark, tmp_path):
    write_file(tmp_path, "outside.csv", b"x")
    write_file(tmp_path, "root/b/inside.csv", b"xy")
    expected_lengths = {
        ("b", "inside.csv"): 2,
        ("b", "../../outside.csv"): None,
        ("..", "outside.csv"): None,
        (None, "inside.csv"): None,
    }
    files_df = Buckets(spark, str(tmp_path / "root")).look_up(
        frame(spark, expected_lengths, FILE_FIELDS)
    )
    assert {file[:2]: file.length for file in files_df.collect()} == expected_lengths


def test_database_load_is_retried_after_duplicate_task_write(spark, monkeypatch):
    original_append = Database._append
    writes_per_attempt = [2, 2, 1]

    def append_with_retried_task(*args):
        for _ in range(writes_per_attempt.pop(0)):
            original_append(*args)

    monkeypatch.setattr(Database, "_append", append_with_retried_task)
    with embedded_database(spark) as database:
        database.load(spark.range(-5, 20), "numbers", load_id=1)
        assert_same_rows(
            database.scan("numbers", "id").select("id"), spark.range(-5, 20)
        )
        assert database.scan("numbers", "id").rdd.getNumPartitions() > 1
    assert not writes_per_attempt


def test_database_is_configured_from_session_settings(spark, setting):
    # The URL and credentials are dummy values.
    setting("spark.marketbars.jdbc.url", "jdbc:mysql://db.invalid/market")
    setting("spark.marketbars.jdbc.password", "not-a-password")
    with session_database(spark) as database:
        assert database.url == "jdbc:mysql://db.invalid/market"
        assert database.options == {"password": "not-a-password"}
        assert "not-a-password" not in repr(database)


def test_scratch_space_uses_shared_folder_and_cleans_up_on_exit(spark):
    with runtime.scratch_space(spark):
        staged_df = runtime.run_in_parallel(
            spark, lambda: runtime.materialize(spark.range(1))
        )[0]
        staged_file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert staged_file.exists()
    shared_dir = Path(runtime.shared_folder(spark).removeprefix("file:"))
    assert (
        shared_dir in staged_file.parents
        and shared_dir.exists()
        and not staged_file.exists()
    )
