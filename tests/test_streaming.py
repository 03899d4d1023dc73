"""Test streaming jobs across micro-batches and after failures that make Spark replay a batch."""

import os
import time
from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from marketbars.plans import files, streams
from marketbars.sources import folders, inbox
from marketbars.sources.buckets import Buckets
from marketbars.sources.dataset import (
    MESSAGE_SCHEMA,
    NOTIFICATION_SCHEMA,
    REQUEST_SCHEMA,
    UPLOAD_LOG_SCHEMA,
)
from marketbars.sources.inbox import Inbox
from marketbars.sources.tables import ParquetTable
from marketbars.sources.topics import FolderTopic
from marketbars.streaming import backlog
from marketbars.streaming.archive import TopicArchive
from marketbars.streaming.chain import SmaTableKeeper
from marketbars.streaming.clean_bars import CleanBars
from marketbars.streaming.file_feed import BucketInventory, FilePublisher, FolderWatcher
from marketbars.streaming.live_averages import CrossoverAlerts, LiveAverages
from marketbars.streaming.live_lookups import LiveLookups
from marketbars.streaming.monitoring import SilentStocks, UploadNoticeMatcher
from marketbars.streaming.settled_averages import SettledAverages
from tests.compare import assert_same_rows
from tests.made_up import (
    START,
    bar,
    bar_frame,
    body,
    csv_file,
    day,
    frame,
    message_frame,
    notice_frame,
    record,
)


def await_query(query):
    query.awaitTermination()
    return query


def backdate_file(path, days: int) -> None:
    os.utime(path, (time.time() - days * 86_400,) * 2)


@pytest.fixture
def topic(spark, folder) -> FolderTopic:
    return FolderTopic(spark, f"{folder}/topic")


@pytest.fixture
def queue(spark, folder) -> Inbox:
    return Inbox(spark, f"{folder}/queue", NOTIFICATION_SCHEMA)


@pytest.fixture
def send(spark, topic):
    """Return a helper that publishes bars and runs a job until it has processed them."""
    first_ids = count(step=1000)

    def publish_and_run(job, *bars):
        topic.publish(message_frame(spark, bars, next(first_ids)))
        return await_query(job.start(topic.subscribe()))

    return publish_and_run


@pytest.fixture
def crashing_once(monkeypatch):
    """Wrap a job's start method so each run fails after its first table write, then restarts."""
    original_write = ParquetTable._write

    def wrap(start):
        def crash_and_restart(*inputs):
            call_counter = count()

            def write_and_fail(*args):
                if next(call_counter) == 0:
                    original_write(*args)
                raise RuntimeError("stopped for the test")

            with monkeypatch.context() as patch:
                patch.setattr(ParquetTable, "_write", write_and_fail)
                with pytest.raises(
                    StreamingQueryException, match="stopped for the test"
                ):
                    start(*inputs).awaitTermination()
            return start(*inputs)

        return crash_and_restart

    return wrap


def test_subscriber_ignores_uncommitted_load(spark, folder, topic, monkeypatch):
    messages_df = message_frame(spark, [bar("A", i, 1) for i in range(20)])
    with monkeypatch.context() as patch:
        # Simulate a load that writes all its files but fails before the commit rename.
        patch.setattr(folders, "rename", lambda *_: None)
        topic.publish(messages_df, "load")
    topic.publish(messages_df, "load")
    archive = TopicArchive(spark, folder)
    await_query(archive.start(topic.subscribe()))
    assert_same_rows(archive.read(), messages_df)


def test_inbox_limits_batch_size_and_reads_files_of_any_age(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(inbox, "FILES_PER_BATCH", 2)
    message_inbox = Inbox(spark, str(tmp_path / "in"), MESSAGE_SCHEMA, "json")
    archive = TopicArchive(spark, str(tmp_path / "out"))
    stream_df = message_inbox.stream()
    for message_ids, age_days in (((0, 1, 2), 0), ((3, 4, 5), 30)):
        for message_id in message_ids:
            (tmp_path / f"in/{message_id}.json").write_text(
                f'{{"message_id": {message_id}}}'
            )
            backdate_file(tmp_path / f"in/{message_id}.json", age_days)
        batches = await_query(archive.start(stream_df)).recentProgress
        assert [batch["numInputRows"] for batch in batches] == [2, 1]
    assert archive.read().count() == 6


def test_backlog_keeps_exact_batch_sizes_after_pause_and_failure(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(backlog, "_LEAST_FILE_ROWS", 3)
    messages_df = message_frame(spark, [bar("A", i % 10, 1) for i in range(23)])
    job = backlog.BacklogConsumer(spark, backlog.TOPIC_SOURCE, folder, batch_limit=7)
    job.work_off(messages_df, last_batch=1)
    assert job.ledger.read().count() == 1
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job.ledger, "append", None)
        job.work_off(messages_df)
    job.work_off(messages_df)
    ledger_df = job.ledger.read().select("batch_no", "n_messages", "first_at", "n_new")
    start_times = [START + timedelta(minutes=minutes) for minutes in (0, 7, 14, 21)]
    assert_same_rows(
        ledger_df, list(zip((1, 2, 3, 4), (7, 7, 7, 2), start_times, (7, 3, 0, 0)))
    )
    assert job.items.read().count() == 10
    with pytest.raises(ValueError, match="another batch limit"):
        backlog.BacklogConsumer(
            spark, backlog.TOPIC_SOURCE, folder, batch_limit=8
        ).work_off(messages_df)


def test_live_lookups_align_requests_and_feed_by_event_time(spark, folder, topic):
    service = LiveLookups(spark, folder)
    requests = Inbox(spark, f"{folder}/calls", REQUEST_SCHEMA)

    def run_lookups_at(*minutes: int) -> dict:
        route = "/Pull20DaysMovingAverage"
        rows = [(n, START + timedelta(minutes=n), None, route, "A") for n in minutes]
        requests.deliver(frame(spark, rows, REQUEST_SCHEMA))
        await_query(service.start(topic.subscribe(), requests.stream()))
        return {row.request_id: row[3:] for row in service.read().collect()}

    # One bar per minute, with a duplicate at minute 300 and a late arrival at minute 301.
    bars = [*(bar("A", n, n) for n in range(300)), bar("A", 0, 0), bar("A", 290, 300)]
    topic.publish(message_frame(spark, bars[:300]))
    expected = {
        5: (6, day(5), None),
        19: (20, day(19), 9.5),
        299: (300, day(299), 289.5),
    }
    assert run_lookups_at(5) == {5: expected[5]}
    assert run_lookups_at(19, 299).keys() == {5, 19}
    topic.publish(message_frame(spark, bars[300:], first_id=300))
    assert run_lookups_at(301) == expected
    service.finish()
    assert service.read().filter("request_id = 301").collect()[0][3:] == (
        301,
        day(299),
        290.5,
    )


def test_publishes_notified_files_once_and_reports_missing_files(
    spark, tmp_path, topic, queue
):
    (tmp_path / "in/prices").mkdir(parents=True)
    for name in ("listed", "unlisted"):
        (tmp_path / f"in/prices/{name} file.csv").write_bytes(
            csv_file([bar(name, 0, 1)] * 2)
        )
    publisher = FilePublisher(
        Buckets(spark, str(tmp_path / "in")), topic, str(tmp_path / "out")
    )
    notification = body(record("listed file.csv"), record("lost.csv"))
    for notification_id in ("first", "second"):
        queue.deliver(notice_frame(spark, {notification_id: notification}))
        await_query(publisher.start(queue.stream()))
    assert [message.message_key for message in topic.read().collect()] == [
        b"listed"
    ] * 2
    assert_same_rows(publisher.missing.read(), [("prices", "lost.csv")])


def test_sweep_publishes_missed_files_once_despite_late_notification(
    spark, tmp_path, topic, queue
):
    (tmp_path / "in/prices").mkdir(parents=True)
    publisher = FilePublisher(
        Buckets(spark, str(tmp_path / "in")), topic, str(tmp_path / "out")
    )

    def upload(*names: str) -> None:
        for name in names:
            (tmp_path / f"in/prices/{name}.csv").write_bytes(
                csv_file([bar(name, 0, 1)])
            )

    def notify_and_run(*names: str) -> None:
        queue.deliver(
            notice_frame(spark, {name: body(record(f"{name}.csv")) for name in names})
        )
        await_query(publisher.start(queue.stream()))

    upload("usual", "quiet")
    notify_and_run("usual", "slow")
    upload("slow")
    for load_id in ("first", "first", "second"):
        publisher.sweep(load_id)
    notify_and_run("quiet")
    keys = sorted(message.message_key for message in topic.read().collect())
    assert keys == [b"quiet", b"slow", b"usual"]


def test_folder_watcher_ingests_each_csv_once_and_ignores_overwrites(spark, tmp_path):
    bucket = tmp_path / "in/prices"
    (bucket / "d/e").mkdir(parents=True)
    watcher = FolderWatcher(Buckets(spark, str(tmp_path / "in")), str(tmp_path / "out"))
    for run, names in enumerate(
        [("a.csv", "d/e/b [1].csv", "p.jpg"), ("a.csv", "c.CSV"), ()]
    ):
        for name in names:
            (bucket / name).write_bytes(csv_file([bar(f"wave {run}", 0, 1)]))
        await_query(watcher.start())
    expected = [("a.csv", "wave 0"), ("d/e/b [1].csv", "wave 0"), ("c.CSV", "wave 1")]
    assert_same_rows(watcher.raw_rows.read().select("object_key", "symbol"), expected)


def test_folder_watcher_ingests_files_once_regardless_of_age(
    spark, tmp_path, crashing_once
):
    (bucket := tmp_path / "in/prices").mkdir(parents=True)
    buckets = Buckets(spark, str(tmp_path / "in"))
    watcher = FolderWatcher(buckets, str(tmp_path / "out"), files_per_load=1)
    for run, file_ages in enumerate(
        [{"a": 30}, {"b": 0}, {"a": 0, "old": 10, "older": 30}]
    ):
        for name, age_days in file_ages.items():
            (bucket / f"{name}.csv").write_bytes(csv_file([bar(f"{name} {run}", 0, 1)]))
            backdate_file(bucket / f"{name}.csv", age_days)
        await_query(crashing_once(watcher.start)())
    symbols = sorted(row.symbol for row in watcher.raw_rows.read().collect())
    assert symbols == ["a 0", "b 1", "old 2", "older 2"]


def test_out_of_order_create_event_does_not_restore_deleted_object(
    spark, folder, queue
):
    inventory = BucketInventory(spark, folder)
    events = [
        ("Created", "0F", 1),
        ("Removed", "100", 0),
        ("Created", "00ff", 0),
        ("Created", "101", 1),
    ]
    for event_type, sequencer, expected_count in events:
        notification = body(
            record("a.jpg", f"Object{event_type}:Any", sequencer=sequencer)
        )
        queue.deliver(notice_frame(spark, {sequencer: notification}))
        await_query(inventory.start(queue.stream()))
        assert inventory.objects.read().count() == expected_count


def test_stream_resumes_from_backfilled_tables(spark, folder, send):
    updater = SmaTableKeeper(spark, folder)
    updater.tables.rebuild(
        bar_frame(spark, [bar("A", close, close) for close in range(2, 21)])
    )
    send(updater, bar("A", 1, 1), bar("A", 20, 20))
    sma_df = updater.tables.lookup("A", 20).dropna().select("close", "close_sma")
    assert (updater.read().count(), sma_df.collect()) == (60, [(20, 10.5)])


def test_job_with_trigger_interval_keeps_running(spark, folder, topic):
    job = CleanBars(spark, folder)
    query = job.start(topic.subscribe(), interval="100 milliseconds")
    try:
        for close in (1, 2):
            topic.publish(message_frame(spark, [bar("A", 0, 1), bar("A", 0, close)]))
            # Wait twice: the first call can return after a poll that started before the publish.
            query.processAllAvailable()
            query.processAllAvailable()
            assert job.read().count() == close
    finally:
        query.stop()


def test_watermark_bounds_state_size(spark, folder, send):
    job = CleanBars(spark, folder, lateness_days=2)
    send(job, *(bar("A", day_offset, 1) for day_offset in range(-30_000, 21, 10)))
    query = send(
        job, bar("A", 20, 1), bar("B", 19, 1), bar("B", 18, 1), bar("A", 10, 1)
    )
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2
    assert dict(job.read().groupBy("symbol").count().collect()) == {"A": 3003, "B": 1}


def test_live_averages_emit_immediately_and_parse_each_message_once(
    spark, folder, send
):
    job = LiveAverages(spark, folder)
    query = send(job, *(bar("A", close, close) for close in range(1, 20)))
    assert query.lastProgress["numInputRows"] == job.read().count() == 19
    arrivals = [(19, 99), (5, 5), (21, 20), (20, 77), (21, 20)]
    send(job, *(bar("A", day_offset, close) for day_offset, close in arrivals))
    appended_df = (
        job.read().filter("close > 19").select("close", "is_late", "close_sma_20")
    )
    assert_same_rows(
        appended_df, [(99.0, True, None), (20.0, False, 10.5), (77.0, True, None)]
    )


def test_crossover_alerts_retain_direction_while_averages_are_equal(
    spark, folder, send
):
    job = CrossoverAlerts(spark, folder, fast=1, slow=2)
    send(job, bar("A", 0, 1), bar("A", 1, 5))
    send(job, *(bar("A", day_offset, 5) for day_offset in range(2, 9)))
    assert job.read().isEmpty()
    send(job, bar("A", 9, 4))
    assert_same_rows(job.read().drop("message_id"), [("A", day(9), "down", 4.0, 4.5)])


def test_bars_are_buffered_for_late_arrivals_per_symbol(spark, folder, send):
    job = SettledAverages(spark, folder)

    def get_emitted_keys() -> set:
        return {(row.symbol, row.trade_date.day) for row in job.read().collect()}

    send(job, bar("A", 19, 1), bar("A", 19, 1))
    send(job, bar("A", 18, 1), bar("A", 17, 1), bar("B", 0, 1))
    assert get_emitted_keys() == set()
    send(job, bar("A", 20, 1))
    assert get_emitted_keys() == {("A", 19)}
    job.finish()
    assert get_emitted_keys() == {("A", 19), ("A", 20), ("A", 21), ("B", 1)}


def test_finalized_averages_retain_only_lookback_and_pending_bars(spark, folder, send):
    job = SettledAverages(spark, folder)
    for start_day in (0, 300):
        send(
            job,
            *(
                bar("A", day_offset, 1)
                for day_offset in range(start_day, start_day + 300)
            ),
        )
        state_counts = dict(job.held.read().groupBy("is_released").count().collect())
        assert state_counts == {True: 199, False: 2}


def test_inactivity_is_reported_before_stock_resumes(spark, folder, topic):
    job = SilentStocks(spark, folder)

    def publish_and_get_alerts(*events: tuple[str, float]):
        rows = [
            (0, START + timedelta(hours=hours), None, bar(symbol, 0, 1).payload())
            for symbol, hours in events
        ]
        topic.publish(frame(spark, rows, MESSAGE_SCHEMA))
        await_query(job.start(topic.subscribe()))
        return job.read()

    assert_same_rows(publish_and_get_alerts(("A", 0), ("C", 0), ("B", 120)), [])
    assert_same_rows(
        publish_and_get_alerts(("B", 120.001)), [("A", START, None), ("C", START, None)]
    )
    # A late-arriving message shows that C was never inactive, so its alert is retracted.
    alerts_df = publish_and_get_alerts(("A", 130), ("C", 100))
    assert_same_rows(alerts_df, [("A", START, START + timedelta(hours=130))])


def test_upload_matches_first_on_time_notification_and_state_is_evicted(
    spark, folder, queue
):
    matcher = UploadNoticeMatcher(spark, folder)
    upload_log = Inbox(spark, f"{folder}/log", UPLOAD_LOG_SCHEMA)
    events = [(0, "v1", "v0"), (30, "v2", "v1"), (60, "v3", "v1"), (600, "v4", "v2")]
    for minutes, uploaded_version, notified_version in events:
        event_time = START + timedelta(minutes=minutes)
        notification = body(record("a", versionId=notified_version))
        upload_log.deliver(
            frame(spark, [(uploaded_version, event_time)], UPLOAD_LOG_SCHEMA)
        )
        queue.deliver(notice_frame(spark, {f"at {minutes}": notification}, event_time))
        query = await_query(matcher.start(upload_log.stream(), queue.stream()))
    notification_ids = dict(matcher.read().select("version_id", "notice_id").collect())
    assert notification_ids == {"v1": "at 30", "v2": None, "v3": None, "v4": None}
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == matcher.salts + 1
