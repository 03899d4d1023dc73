"""Monitor the feed for malformed messages, inactive symbols and uploads without a notification."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.functions.calendar import (
    MICROS_PER_HOUR,
    utc_day,
    utc_hour,
    floor_to_units,
)
from marketbars.operators.cleaning import is_complete
from marketbars.operators.messages import message_bars, parse_messages
from marketbars.operators.notifications import filter_created, extract_records
from marketbars.runtime import run_in_parallel, materialize, union_all
from marketbars.sources.tables import ACTION, DELETED, INSERTED, UPDATED, ParquetTable
from marketbars.streaming.repeats import deduplicate_within_chunks
from marketbars.streaming.runner import for_each_batch, with_cached_batch

STALE_DAYS = 2


class FeedHealth:
    """Count complete, incomplete, unparseable and stale messages per UTC hour."""

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        schema = (
            "hour_start TIMESTAMP, n_messages BIGINT, n_unreadable BIGINT, n_incomplete BIGINT, "
            "n_complete BIGINT, n_stale BIGINT"
        )
        self.table = ParquetTable(spark, f"{output}/hours", schema, ["hour_start"])

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        published_at = F.col("published_at")
        is_object = F.col("is_object")
        is_stale = F.datediff(utc_day(published_at), "trade_date") >= STALE_DAYS
        hourly_counts = (
            parse_messages(messages)
            .groupBy(utc_hour(published_at).alias("hour_start"))
            .agg(
                F.count("*").alias("n_messages"),
                F.count_if(~is_object).alias("n_unreadable"),
                F.count_if(is_object & ~is_complete()).alias("n_incomplete"),
                F.count_if(is_complete()).alias("n_complete"),
                F.count_if(is_complete() & is_stale).alias("n_stale"),
            )
        )
        return for_each_batch(
            hourly_counts, self.table.upsert, self.output, interval, mode="update"
        )

    def read(self) -> DataFrame:
        return self.table.read()


class SilentStocks:
    """Open an alert when a symbol has no bars for over ``hours``, and close it when they resume.

    The current time is the latest event time across all symbols, so replaying a topic produces
    the same alerts.
    """

    def __init__(self, spark: SparkSession, output: str, hours: int = 120):
        self.output = output
        self.limit = hours * MICROS_PER_HOUR
        self.alerts = ParquetTable(
            spark,
            f"{output}/alerts",
            "symbol STRING, silent_from TIMESTAMP, resumed_at TIMESTAMP",
            ["symbol", "silent_from"],
        )
        self.last_seen = ParquetTable(
            spark,
            f"{output}/last_seen",
            "symbol STRING, last BIGINT, has_alert BOOLEAN",
            ["symbol"],
        )

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        events = message_bars(messages).selectExpr(
            "symbol", "unix_micros(published_at) AS time"
        )
        return for_each_batch(events, self._advance, self.output, interval)

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _advance(self, events: DataFrame, load: str) -> None:
        active_spans = materialize(self._active_spans(events, load))
        (max_event_time,) = active_spans.agg(F.max("last")).first()
        is_inactive = (
            F.coalesce("next", F.lit(max_event_time)) - F.col("last") > self.limit
        )
        has_alert = F.col("has_alert").eqNullSafe(True)
        has_resumed = F.col("next").isNotNull()
        action = F.when(
            has_alert & has_resumed, F.when(is_inactive, UPDATED).otherwise(DELETED)
        )
        alerts = active_spans.select(
            "symbol",
            F.timestamp_micros("last").alias("silent_from"),
            F.timestamp_micros("next").alias("resumed_at"),
            action.when(~has_alert & is_inactive, INSERTED).alias(ACTION),
        )
        last_seen_updates = active_spans.filter(
            ~has_resumed & ~F.col("has_alert").eqNullSafe(is_inactive)
        )
        run_in_parallel(
            events.sparkSession,
            lambda: self.alerts.upsert(alerts.dropna(subset=ACTION), load),
            lambda: self.last_seen.upsert(
                last_seen_updates.withColumn("has_alert", is_inactive), load
            ),
        )

    def _active_spans(self, events: DataFrame, load: str) -> DataFrame:
        """Return each activity span's end time (``last``) and the next span's start (``next``).

        Messages are aggregated to one row per symbol and time bucket. Buckets are as wide as the
        inactivity threshold, so no gap within a bucket can exceed it.
        """
        time_buckets = events.groupBy(
            "symbol", floor_to_units(F.col("time"), self.limit).alias("slot")
        )
        new_spans = time_buckets.agg(
            F.min("time").alias("first"), F.max("time").alias("last")
        )
        last_seen = self.last_seen.read(before=load).selectExpr(
            "*", "last AS first", "last AS known"
        )
        symbol_window = Window.partitionBy("symbol")
        return (
            union_all([new_spans, last_seen])
            .withColumn("known", F.max("known").over(symbol_window))
            .filter("slot IS NULL OR known IS NULL OR last > known")
            .withColumn("next", F.lead("first").over(symbol_window.orderBy("last")))
            .select("symbol", "last", "next", "has_alert")
        )


class UploadNoticeMatcher:
    """Record every upload with its earliest matching notification within ``hours``, if any.

    Uploads are written immediately and updated when the stream-stream join finds a match, so
    output never waits for a watermark. Each stream may be out of order by ``watermark_delay``.
    The join key is salted to spread an upload's notifications over ``n_salts`` state keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        hours: int = 1,
        watermark_delay: str = "1 hour",
        n_salts: int = 8,
    ):
        self.output = output
        self.hours = hours
        self.disorder = watermark_delay
        self.salts = n_salts
        schema = "version_id STRING, uploaded_at TIMESTAMP, notice_id STRING, sent_at TIMESTAMP"
        self.table = ParquetTable(spark, f"{output}/outcomes", schema, ["version_id"])

    def start(
        self, uploads: DataFrame, notifications: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        uploads = uploads.select("version_id", "uploaded_at")
        salted_uploads = uploads.withWatermark("uploaded_at", self.disorder).withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(self.salts - 1)))
        )
        creation_events = filter_created(extract_records(notifications)).selectExpr(
            "version_id AS announced", "sent_at", "notice_id"
        )
        salted_notifications = (
            deduplicate_within_chunks(
                creation_events.dropna(), ["announced", "sent_at"], ["notice_id"]
            )
            .withColumn("notice_salt", F.pmod(F.hash("notice_id"), F.lit(self.salts)))
            .withWatermark("sent_at", self.disorder)
        )
        join_condition = F.expr(
            "version_id = announced AND salt = notice_salt AND sent_at >= uploaded_at"
            f" AND sent_at <= uploaded_at + INTERVAL {self.hours} HOURS"
        )
        matches = salted_uploads.join(salted_notifications, join_condition).select(
            *self.table.columns
        )
        outcomes = union_all([uploads, matches])
        return for_each_batch(
            outcomes, with_cached_batch(self._record), self.output, interval
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _record(self, outcomes: DataFrame, load: str) -> None:
        (min_upload_time,) = outcomes.agg(F.unix_micros(F.min("uploaded_at"))).first()
        is_recent = F.col("uploaded_at") >= F.timestamp_micros(F.lit(min_upload_time))
        existing_rows = self.table.read(before=load).filter(is_recent)
        existing_rows = existing_rows.join(
            outcomes.select("version_id").distinct(), "version_id", "semi"
        )
        notification = F.when(
            F.col("sent_at").isNotNull(), F.struct("sent_at", "notice_id")
        )
        action = F.when(F.count("is_stored") > 0, UPDATED).otherwise(INSERTED)
        changes = (
            union_all([outcomes, existing_rows.withColumn("is_stored", F.lit(True))])
            .groupBy("version_id", "uploaded_at")
            .agg(F.min(notification).alias("notice"), action.alias(ACTION))
        )
        self.table.upsert(changes.select("*", "notice.*"), load)
