"""Parsing of JSON bucket notifications into records, rejects and a manifest of CSV files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.calendar import utc_day
from marketbars.functions.json_text import mark_quoted_elements, parse_object
from marketbars.functions.object_keys import decode_key, is_csv
from marketbars.operators.columns import with_columns_no_pushdown
from marketbars.schema import FILE_KEY

# Schema of one element of a notification's Records array, as sent by the object store. The event
# time and size are read as strings so that a malformed value cannot invalidate the whole record.
RECORD_SCHEMA = """
    eventVersion STRING, eventSource STRING, awsRegion STRING, eventTime STRING, eventName STRING,
    userIdentity STRUCT<principalId STRING>,
    requestParameters STRUCT<sourceIPAddress STRING>,
    responseElements STRUCT<`x-amz-request-id` STRING, `x-amz-id-2` STRING>,
    s3 STRUCT<
        s3SchemaVersion STRING,
        configurationId STRING,
        bucket STRUCT<name STRING, ownerIdentity STRUCT<principalId STRING>, arn STRING>,
        object STRUCT<key STRING, size STRING, eTag STRING, versionId STRING, sequencer STRING>>
"""
REJECTS_SCHEMA = "notice_id STRING, record_no INT, reason STRING, body STRING"

_ISO_TIME = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"


def is_creation() -> Column:
    """Return whether a record is an object creation event of any kind, such as upload or copy."""
    return F.col("event_name").startswith("ObjectCreated")


def is_removal() -> Column:
    """Return whether a record is an object removal event."""
    return F.col("event_name").startswith("ObjectRemoved")


def parse_notifications(notices: DataFrame) -> DataFrame:
    """Add ``is_object`` and the parsed ``records`` of each ``body``.

    Each record is parsed separately so that a malformed one does not affect the others.
    """
    envelope = parse_object(
        mark_quoted_elements(F.col("body")), "Records ARRAY<STRING>"
    )
    parsed = with_columns_no_pushdown(notices, {"envelope": envelope})
    records = F.transform(
        "envelope.Records", lambda text: F.from_json(text, RECORD_SCHEMA)
    )
    columns = {"is_object": F.col("envelope").isNotNull(), "records": records}
    return with_columns_no_pushdown(parsed, columns, drop=["envelope"])


def explode_notifications(notices: DataFrame) -> DataFrame:
    """Flatten notifications into one row per record.

    A body without records yields one row with a null ``record_no``. ``reason`` holds the
    rejection reason and is null for valid rows.
    """
    exploded = parse_notifications(notices).select(
        *notices.columns,
        "is_object",
        F.posexplode_outer("records").alias("record_no", "record")
    )
    s3_object = F.col("record.s3.object")
    fields = {
        "event_time": _parse_iso_timestamp(F.col("record.eventTime")),
        "event_name": F.col("record.eventName"),
        "region": F.col("record.awsRegion"),
        "principal_id": F.col("record.userIdentity.principalId"),
        "source_ip": F.col("record.requestParameters.sourceIPAddress"),
        "store_request_id": F.col("record.responseElements.`x-amz-request-id`"),
        "bucket": F.col("record.s3.bucket.name"),
        "raw_key": s3_object["key"],
        "object_key": decode_key(s3_object["key"]),
        "size": s3_object["size"].try_cast("bigint"),
        "etag": s3_object["eTag"],
        "version_id": s3_object["versionId"],
        "sequencer": s3_object["sequencer"],
    }
    reason = (
        F.when(~F.col("is_object"), "malformed_json")
        .when(F.col("record_no").isNull(), "no_records")
        .when(F.col("event_name").isNull(), "no_event_name")
        .when(is_creation() & F.col("raw_key").isNull(), "no_key")
    )
    return (
        exploded.withColumns(fields)
        .withColumn("reason", reason)
        .drop("is_object", "record")
    )


def extract_records(notices: DataFrame, first_only: bool = False) -> DataFrame:
    """Return all event records as flat, typed rows, or optionally only the first of each body."""
    condition = (
        F.col("record_no") == 0 if first_only else F.col("record_no").isNotNull()
    )
    return explode_notifications(notices).filter(condition).drop("body", "reason")


def extract_rejects(notices: DataFrame) -> DataFrame:
    """Return the rejected bodies and records, once per delivery."""
    rejected = explode_notifications(notices).filter(F.col("reason").isNotNull())
    return rejected.select("notice_id", "record_no", "reason", "body")


def filter_created(records: DataFrame) -> DataFrame:
    """Keep the creation events."""
    return records.filter(is_creation())


def filter_csv(df: DataFrame) -> DataFrame:
    """Keep the rows whose ``object_key`` names a CSV file."""
    return df.filter(is_csv(F.col("object_key")))


def csv_creations(notices: DataFrame) -> DataFrame:
    """Return the creation events for CSV files, including duplicates."""
    return filter_csv(filter_created(extract_records(notices)))


def build_file_manifest(notices: DataFrame) -> DataFrame:
    """Return the distinct CSV files that have a creation event."""
    return csv_creations(notices).select(*FILE_KEY).distinct()


def count_daily_outcomes(notices: DataFrame) -> DataFrame:
    """Count items per day and outcome: rejected, not_creation, not_csv, listed or repeat.

    Items are pre-aggregated by file and day, and one item on a file's earliest day counts as
    listed. This avoids sending all notifications for a frequently repeated file to a single task.
    """
    skip_reason = (
        F.when(F.col("reason").isNotNull(), "rejected")
        .when(~is_creation(), "not_creation")
        .when(~is_csv(F.col("object_key")), "not_csv")
    )
    items = explode_notifications(notices).select(
        "notice_id",
        "record_no",
        skip_reason.alias("refusal"),
        F.when(skip_reason.isNull(), F.struct(*FILE_KEY)).alias("file"),
        utc_day(F.col("sent_at")).alias("sent_date"),
    )
    daily_file_counts = items.distinct().groupBy("refusal", "file", "sent_date").count()
    first_day = F.min("sent_date").over(Window.partitionBy("refusal", "file"))
    n_listed = (F.col("refusal").isNull() & (F.col("sent_date") == first_day)).cast(
        "bigint"
    )
    return (
        daily_file_counts.withColumn("n_listed", n_listed)
        .selectExpr(
            "sent_date",
            "stack(2, 'listed', n_listed, coalesce(refusal, 'repeat'), count - n_listed)"
            " AS (outcome, n_items)",
        )
        .filter("n_items > 0")
        .groupBy("sent_date", "outcome")
        .agg(F.sum("n_items").alias("n_items"))
    )


def _parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp. A missing offset means UTC, regardless of session time zone."""
    date_time, seconds, offset = (
        F.nullif(F.regexp_extract(text, _ISO_TIME, group), F.lit(""))
        for group in (1, 2, 3)
    )
    normalized = F.concat(
        date_time, F.coalesce(seconds, F.lit(":00")), F.coalesce(offset, F.lit("Z"))
    )
    return normalized.try_cast("timestamp")
