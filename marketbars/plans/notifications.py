"""Queries over messages from the bucket notification queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.object_keys import is_csv
from marketbars.operators import notifications
from marketbars.operators.uploads import reconcile_with_notifications
from marketbars.runtime import new_folder
from marketbars.sources.dataset import read_for_parsing, read_table
from marketbars.sources.replay import replay_notifications
from marketbars.sources.tables import ParquetTable
from marketbars.streaming.file_feed import BucketInventory, FileMonitor


def read_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded queue messages, including duplicate deliveries."""
    return read_for_parsing(spark, data_dir, "queue_messages")


# ``items`` has one row per record, or per message body if it has no records.
# ``listings`` has the creation events for CSV files.
ITEMS_SQL = r"""bodies AS (
    SELECT *, count(*) AS copies, try(json_type(body)) IS NOT DISTINCT FROM 'OBJECT' AS is_object
    FROM queue_messages GROUP BY ALL
), elements AS (
    SELECT bodies.*, record, (place - 1)::INT AS record_no, record ->> 'eventName' AS event_name,
        record ->> '$.s3.bucket.name' AS bucket, record ->> '$.s3.object.key' AS raw_key,
        record ->> '$.s3.object.versionId' AS version_id,
        record ->> '$.s3.object.sequencer' AS sequencer,
        TRY_CAST(record ->> '$.s3.object.size' AS BIGINT) AS size
    FROM bodies LEFT JOIN unnest(json_extract(IF(is_object, body, NULL), '$.Records[*]'))
        WITH ORDINALITY AS split(record, place) ON true
), items AS (
    SELECT *, starts_with(event_name, 'ObjectCreated') AS is_creation,
        coalesce(
            try(url_decode(replace(raw_key, '+', ' '))),
            replace(decode(TRY_CAST(regexp_replace(
                replace(raw_key, '+', ' '), '%([0-9A-Fa-f]{2})', '\\x\1', 'g') AS BLOB), 'replace'),
                '?', chr(65533))) AS object_key,
        CASE WHEN NOT is_object THEN 'malformed_json'
            WHEN record_no IS NULL THEN 'no_records'
            WHEN event_name IS NULL THEN 'no_event_name'
            WHEN is_creation AND raw_key IS NULL THEN 'no_key' END AS reason
    FROM elements
), listings AS (
    SELECT * FROM items WHERE is_creation AND lower(object_key) LIKE '%.csv'
)"""


def notification_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed event log with one row per notification record and decoded object keys."""
    notifications_df = read_notifications(spark, data_dir).select("notice_id", "body")
    return notifications.extract_records(notifications_df).distinct()


EVENT_LOG_SQL = rf"""
WITH {ITEMS_SQL}
SELECT notice_id, record_no,
    TRY_CAST(regexp_extract(record ->> 'eventTime', '^[\d-]+T.*') AS TIMESTAMPTZ) AS event_time,
    event_name, record ->> 'awsRegion' AS region,
    record ->> '$.userIdentity.principalId' AS principal_id,
    record ->> '$.requestParameters.sourceIPAddress' AS source_ip,
    record ->> '$.responseElements."x-amz-request-id"' AS store_request_id,
    bucket, raw_key, object_key, size, record ->> '$.s3.object.eTag' AS etag, version_id, sequencer
FROM items WHERE record_no IS NOT NULL
"""


def notification_first_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key created by each message's first record, for any file type, with duplicates."""
    records_df = notifications.extract_records(
        read_notifications(spark, data_dir), first_only=True
    )
    created_df = notifications.filter_created(records_df).dropna(subset="object_key")
    return created_df.select(
        "notice_id", "object_key", is_csv(F.col("object_key")).alias("is_csv")
    )


FIRST_KEYS_SQL = f"""
WITH {ITEMS_SQL}
SELECT notice_id, object_key, lower(object_key) LIKE '%.csv' AS is_csv
FROM items, unnest(range(copies)) WHERE record_no = 0 AND is_creation AND raw_key IS NOT NULL
"""


def notification_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each invalid notification or record to a rejects table, with the reason."""
    rejects = ParquetTable(
        spark, new_folder(spark, "rejects"), notifications.REJECTS_SCHEMA
    )
    rejects.replace(
        notifications.extract_rejects(read_notifications(spark, data_dir)).distinct()
    )
    return rejects.read()


REJECTS_SQL = f"""
WITH {ITEMS_SQL} SELECT notice_id, record_no, reason, body FROM items WHERE reason IS NOT NULL
"""


def notification_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, filtered, duplicate and listed records per day."""
    return notifications.count_daily_outcomes(read_notifications(spark, data_dir))


DAILY_OUTCOMES_SQL = f"""
WITH {ITEMS_SQL}, refusals AS (
    SELECT *, CASE WHEN reason IS NOT NULL THEN 'rejected'
        WHEN NOT is_creation THEN 'not_creation'
        WHEN lower(object_key) NOT LIKE '%.csv' THEN 'not_csv' END AS refusal
    FROM items
), outcomes AS (
    SELECT (sent_at AT TIME ZONE 'UTC')::DATE AS sent_date, coalesce(refusal, IF(row_number() OVER (
        PARTITION BY refusal, bucket, object_key ORDER BY sent_at, notice_id, record_no) = 1,
        'listed', 'repeat')) AS outcome
    FROM refusals
)
SELECT sent_date, outcome, count(*) AS n_items FROM outcomes GROUP BY ALL
"""


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated manifest of CSV files from the notifications in a single batch."""
    return notifications.build_file_manifest(read_notifications(spark, data_dir))


def monitor_new_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the queue as a stream and maintain a deduplicated manifest of new CSV files."""
    monitor = FileMonitor(spark, new_folder(spark, "monitor"))
    replay_notifications(read_table(spark, data_dir, "queue_messages"), monitor.start)
    return monitor.manifest.read()


MANIFEST_SQL = f"WITH {ITEMS_SQL} SELECT DISTINCT bucket, object_key FROM listings"


def bucket_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an inventory of current objects from the stream of creation and removal events."""
    inventory = BucketInventory(spark, new_folder(spark, "inventory"))
    replay_notifications(read_table(spark, data_dir, "queue_messages"), inventory.start)
    return inventory.objects.read()


INVENTORY_SQL = f"""
WITH {ITEMS_SQL}, events AS (
    SELECT *, IF(regexp_full_match(sequencer, '[0-9A-Fa-f]+'), upper(ltrim(sequencer, '0')), NULL)
        AS digits
    FROM items
    WHERE bucket IS NOT NULL AND object_key IS NOT NULL
        AND (is_creation OR starts_with(event_name, 'ObjectRemoved'))
)
SELECT bucket, object_key, version_id, size FROM events
QUALIFY is_creation AND row_number() OVER (PARTITION BY bucket, object_key
    ORDER BY length(digits) DESC, digits DESC, is_creation, version_id DESC, size DESC) = 1
"""


def reconcile_manifest_with_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag CSV files that have no notification, were never uploaded or were rewritten."""
    objects_df = read_table(spark, data_dir, "bucket_objects")
    return reconcile_with_notifications(objects_df, read_notifications(spark, data_dir))


MANIFEST_RECONCILIATION_SQL = f"""
WITH {ITEMS_SQL}, sightings AS (
    SELECT bucket, object_key, notice_id FROM listings
    UNION ALL BY NAME
    SELECT bucket, object_key, content FROM bucket_objects WHERE lower(object_key) LIKE '%.csv'
)
SELECT bucket, object_key, count(DISTINCT notice_id) AS n_notices, count(content) AS n_uploads,
    CASE WHEN n_notices = 0 THEN 'never_announced' WHEN n_uploads = 0 THEN 'missing_object'
        WHEN count(DISTINCT content) > 1 THEN 'rewritten' ELSE 'ok' END AS status
FROM sightings GROUP BY bucket, object_key
"""
