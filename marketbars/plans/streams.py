"""Queries that replay the recorded topic through a streaming job, restarting after each chunk."""

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from marketbars.functions.calendar import MICROS_PER_SECOND
from marketbars.plans.common import (
    AVERAGED_SQL,
    CALENDAR_MEANS_SQL,
    FIELDS_SQL,
    IS_COMPLETE_SQL,
    MESSAGE_BARS_SQL,
    MESSAGE_ROWS_SQL,
    PERIODS_SQL,
    ARRIVALS_WITH_MAX_DATE_SQL,
    SMA_TABLES_SQL,
    direction_sql,
)
from marketbars.plans.notifications import ITEMS_SQL
from marketbars.runtime import new_folder, union_all
from marketbars.schema import WIDE_SMA_COLUMNS
from marketbars.sources.dataset import read_table
from marketbars.sources.replay import replay_messages, replay_uploads_with_notifications
from marketbars.streaming.archive import TopicArchive
from marketbars.streaming.backlog import QUEUE_SOURCE, TOPIC_SOURCE, BacklogConsumer
from marketbars.streaming.chain import SmaTableKeeper
from marketbars.streaming.clean_bars import CleanBars
from marketbars.streaming.live_averages import CrossoverAlerts, LiveAverages
from marketbars.streaming.monitoring import (
    FeedHealth,
    SilentStocks,
    UploadNoticeMatcher,
)
from marketbars.streaming.online_forecast import OnlineForecast
from marketbars.streaming.serving import LatestBars, LiveCalendarReport
from marketbars.streaming.settled_averages import SettledAverages

LATENESS_DAYS = 2
DOWNTIME_START = datetime(2024, 6, 1, tzinfo=UTC)
_MAX_TIMESTAMP = datetime(9999, 1, 1, tzinfo=UTC)

ACCEPTED_SQL = f"""{ARRIVALS_WITH_MAX_DATE_SQL},
bars AS (SELECT * FROM seen WHERE newest IS NULL OR trade_date > newest), {AVERAGED_SQL}"""


def _replay_into_job(job_cls: type, spark: SparkSession, data_dir: str, **job_kwargs):
    """Create a job of the given class, replay the whole topic through it, and return it."""
    job = job_cls(spark, new_folder(spark, "stream"), **job_kwargs)
    replay_messages(read_table(spark, data_dir, "bar_messages"), job.start)
    return job


def topic_to_sma_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job: consume the topic, clean it, and keep the three moving-average tables."""
    return _replay_into_job(SmaTableKeeper, spark, data_dir).read()


TOPIC_AVERAGES_SQL = f"WITH {MESSAGE_BARS_SQL}, {SMA_TABLES_SQL}"


def catch_up_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the queue and topic backlogs a fifth at a time, with a restart; return the ledger."""
    output_dir = new_folder(spark, "backlog")
    ledger_dfs = []
    for source, table_name in (
        (QUEUE_SOURCE, "queue_messages"),
        (TOPIC_SOURCE, "bar_messages"),
    ):
        messages_df = read_table(spark, data_dir, table_name)
        consumer = BacklogConsumer(
            spark, source, output_dir, max(math.ceil(messages_df.count() / 5), 10)
        )
        consumer.work_off(messages_df, last_batch=2)
        consumer.work_off(messages_df)
        ledger_dfs.append(consumer.ledger.read())
    return union_all(ledger_dfs)


_BATCH_NO_SQL = """1 + (row_number() OVER (ORDER BY {}) - 1)
    // greatest((count(*) OVER () + 4) // 5, 10) AS batch_no"""
BACKLOG_LEDGER_SQL = f"""
WITH {ITEMS_SQL}, {MESSAGE_ROWS_SQL},
queue AS (SELECT *, {_BATCH_NO_SQL.format("sent_at, notice_id")} FROM queue_messages),
topic AS (SELECT *, {_BATCH_NO_SQL.format("published_at, message_id")} FROM bar_messages),
batches AS (
    SELECT source, batch_no::INT AS batch_no, count(*) AS n_messages,
        min(sent_at) AS first_at, max(sent_at) AS last_at
    FROM (SELECT 'queue' AS source, batch_no, sent_at FROM queue
        UNION ALL SELECT 'topic', batch_no, published_at FROM topic)
    GROUP BY ALL
), firsts AS (
    SELECT 'queue' AS source, min(batch_no) AS batch_no
    FROM listings JOIN queue USING (notice_id) GROUP BY bucket, object_key
    UNION ALL
    SELECT 'topic', min(batch_no) FROM arrivals JOIN topic USING (message_id) GROUP BY {FIELDS_SQL}
)
SELECT batches.*, count(firsts.batch_no) AS n_new
FROM batches LEFT JOIN firsts USING (source, batch_no) GROUP BY ALL
"""


def stream_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a deduplicated table of typed, complete bars."""
    return _replay_into_job(CleanBars, spark, data_dir).read()


TOPIC_BARS_SQL = f"WITH {MESSAGE_BARS_SQL} SELECT * FROM bars"


def stream_clean_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``stream_clean``, but bound the state by evicting bars two days behind the latest."""
    return _replay_into_job(
        CleanBars, spark, data_dir, lateness_days=LATENESS_DAYS
    ).read()


def stream_sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each bar's moving averages as it arrives, and flag out-of-order bars."""
    return _replay_into_job(LiveAverages, spark, data_dir).read()


LIVE_AVERAGES_SQL = f"""
WITH {ACCEPTED_SQL}
SELECT {FIELDS_SQL}, bar_no IS NULL AS is_late, {", ".join(WIDE_SMA_COLUMNS)}
FROM (SELECT DISTINCT {FIELDS_SQL} FROM arrivals) LEFT JOIN averaged USING ({FIELDS_SQL})
"""


def stream_sma_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit moving averages after waiting two days for each stock's late-arriving bars."""
    job = _replay_into_job(
        SettledAverages, spark, data_dir, lateness_days=LATENESS_DAYS
    )
    job.finish()
    return job.read()


SETTLED_AVERAGES_SQL = f"""
WITH {ARRIVALS_WITH_MAX_DATE_SQL}, bars AS (
    SELECT DISTINCT {FIELDS_SQL} FROM seen
    WHERE newest IS NULL OR newest - trade_date < {LATENESS_DAYS}
), {AVERAGED_SQL}
SELECT * EXCLUDE (bar_no) FROM averaged
"""


def stream_crossover_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert as soon as the 20-day SMA of a stock's close crosses the 50-day SMA."""
    return _replay_into_job(CrossoverAlerts, spark, data_dir).read()


CROSSOVER_ALERTS_SQL = f"""
WITH {ACCEPTED_SQL}
SELECT message_id, symbol, trade_date, direction, close_sma_20, close_sma_50
FROM (SELECT *, {direction_sql("close_sma_20", "close_sma_50")} AS direction FROM averaged)
WHERE direction IS NOT NULL
QUALIFY direction != lag(direction) OVER (PARTITION BY symbol ORDER BY bar_no)
"""


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw topic, resuming after downtime, and return each payload's size and digest."""
    archive = TopicArchive(spark, new_folder(spark, "archive"))
    # The first run ends at the downtime, the second catches up, and the third finds nothing new.
    cutoffs = [
        int(ts.timestamp()) * MICROS_PER_SECOND
        for ts in (DOWNTIME_START, _MAX_TIMESTAMP)
    ]
    replay_messages(read_table(spark, data_dir, "bar_messages"), archive.start, cutoffs)
    return archive.read().selectExpr(
        "message_id",
        "published_at",
        "CAST(length(payload) AS BIGINT) AS payload_bytes",
        "sha2(payload, 256) AS payload_sha256",
    )


ARCHIVE_DIGESTS_SQL = """
SELECT message_id, published_at, octet_length(payload) AS payload_bytes,
    sha256(payload) AS payload_sha256
FROM bar_messages
"""


def stream_calendar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the calendar report as bars arrive on the stream."""
    return _replay_into_job(LiveCalendarReport, spark, data_dir).read()


TOPIC_REPORT_SQL = f"""
WITH {MESSAGE_BARS_SQL}, {PERIODS_SQL}
SELECT level, year, quarter, month, week, count(*) AS n_bars, {CALENDAR_MEANS_SQL}
FROM periods GROUP BY ALL
"""


def stream_latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a serving table with the latest bar for each stock."""
    return _replay_into_job(LatestBars, spark, data_dir).read()


LATEST_BARS_SQL = f"""
WITH {MESSAGE_ROWS_SQL}
SELECT * FROM arrivals QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY trade_date DESC, published_at DESC, message_id DESC) = 1
"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the complete, incomplete, malformed and stale messages per hour."""
    return _replay_into_job(FeedHealth, spark, data_dir).read()


FEED_HEALTH_SQL = f"""
WITH {MESSAGE_ROWS_SQL}, checked AS (
    SELECT *, {IS_COMPLETE_SQL} AS is_complete, published_at AT TIME ZONE 'UTC' AS utc_time
    FROM message_rows
)
SELECT date_trunc('hour', utc_time) AT TIME ZONE 'UTC' AS hour_start, count(*) AS n_messages,
    count(*) FILTER (NOT is_object) AS n_unreadable,
    count(*) FILTER (is_object AND NOT is_complete) AS n_incomplete,
    count(*) FILTER (is_complete) AS n_complete,
    count(*) FILTER (is_complete AND utc_time::DATE - trade_date >= 2) AS n_stale
FROM checked GROUP BY ALL
"""


def stream_silent_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a stock's feed is inactive for over five days, and record when it resumes."""
    return _replay_into_job(SilentStocks, spark, data_dir).read()


FEED_OUTAGES_SQL = f"""
WITH {MESSAGE_ROWS_SQL}
SELECT symbol, published_at AS silent_from,
    lead(published_at) OVER (PARTITION BY symbol ORDER BY published_at) AS resumed_at
FROM arrivals
QUALIFY coalesce(resumed_at, max(published_at) OVER ()) > published_at + INTERVAL 120 HOURS
"""


def stream_upload_notice_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the upload and notification streams to detect uploads unmatched within an hour."""
    matcher = UploadNoticeMatcher(spark, new_folder(spark, "match"))
    uploads_df = read_table(spark, data_dir, "bucket_objects")
    replay_uploads_with_notifications(
        uploads_df, read_table(spark, data_dir, "queue_messages"), matcher.start
    )
    return matcher.read()


UPLOAD_NOTIFICATION_MATCH_SQL = f"""
WITH {ITEMS_SQL}
SELECT uploads.version_id, uploaded_at, notice_id, sent_at
FROM bucket_objects AS uploads LEFT JOIN (FROM items WHERE is_creation) AS creations
    ON creations.version_id = uploads.version_id
    AND sent_at BETWEEN uploaded_at AND uploaded_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY uploads.version_id ORDER BY sent_at, notice_id) = 1
"""


def stream_online_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next close for each incoming bar, training the model online from the stream."""
    return _replay_into_job(OnlineForecast, spark, data_dir).read()
