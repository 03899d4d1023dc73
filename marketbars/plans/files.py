"""Queries over the CSV files that were uploaded to the buckets."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.jobs.csv_loads import (
    backfill_sma_tables,
    build_stock_reports,
    read_csv_bars,
)
from marketbars.jobs.file_rewrites import FileAverages
from marketbars.jobs.stock_table import StockTable
from marketbars.operators import uploads
from marketbars.operators.csv_rows import parse_text_rows
from marketbars.operators.delivery import compare_sources
from marketbars.operators.messages import decode_messages, message_bars
from marketbars.operators.notifications import filter_csv
from marketbars.plans.common import (
    CALENDAR_MEANS_SQL,
    FIELDS_SQL,
    FILE_BARS_SQL,
    FILE_ROWS_SQL,
    FIRST_UPLOADS_SQL,
    IS_COMPLETE_SQL,
    MESSAGE_ROWS_SQL,
    PERIODS_SQL,
    SMA_TABLES_SQL,
    STACKED_SQL,
    stage_csv_buckets,
    read_topic_messages,
)
from marketbars.plans.notifications import ITEMS_SQL, file_manifest
from marketbars.runtime import materialize, new_folder
from marketbars.schema import (
    BAR_ORDER,
    FILE_KEY,
    MAX_SYMBOL_LENGTH,
    PERIODS,
    SMA_COLUMNS,
    TEXT_COLUMNS,
)
from marketbars.sources.buckets import Buckets
from marketbars.sources.dataset import read_for_parsing, read_table
from marketbars.sources.replay import replay_notifications, replay_uploads
from marketbars.sources.topics import FolderTopic, as_text
from marketbars.streaming.chain import UploadPipeline
from marketbars.streaming.file_feed import FilePublisher, FolderWatcher

_VALUE_TEXTS = [TEXT_COLUMNS[field] for field in BAR_ORDER]

LISTED_UPLOADS_SQL = f"""{ITEMS_SQL}, files AS (
    SELECT * FROM bucket_objects SEMI JOIN listings USING (bucket, object_key)
    QUALIFY row_number() OVER (PARTITION BY bucket, object_key ORDER BY uploaded_at, version_id) = 1
)"""


def bucket_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all recorded uploads, including rewrites and non-CSV files."""
    return read_for_parsing(spark, data_dir, "bucket_objects")


def read_bars_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV rows as strings, with normalized column names and their source file."""
    return parse_text_rows(stage_csv_buckets(spark, data_dir).all_pieces()).drop(
        "is_ragged"
    )


CSV_TEXT_SQL = f"""
WITH {FIRST_UPLOADS_SQL}, {FILE_ROWS_SQL}
SELECT bucket, object_key, symbol, {", ".join(_VALUE_TEXTS)} FROM file_text
"""


def read_manifest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manifest's CSV files as strings, opening them by key without listing the buckets."""
    buckets = stage_csv_buckets(spark, data_dir)
    files = buckets.look_up(file_manifest(spark, data_dir))
    return parse_text_rows(buckets.pieces(files)).drop("is_ragged")


LISTED_CSV_TEXT_SQL = f"""
WITH {LISTED_UPLOADS_SQL}, {FILE_ROWS_SQL}
SELECT bucket, object_key, symbol, {", ".join(_VALUE_TEXTS)} FROM file_text
"""


def publish_listed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each row of the manifest's CSV files once and return the decoded messages."""
    messages = as_text(_replay_into_publisher(spark, data_dir).topic.read())
    return decode_messages(messages).select("message_key", "payload", *_VALUE_TEXTS)


def publish_missed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the buckets, publish CSV files whose notification was lost, and return those files."""
    publisher = _replay_into_publisher(spark, data_dir)
    publisher.sweep(load="sweep")
    return publisher.recovered.read()


MISSED_FILES_SQL = f"""
WITH {ITEMS_SQL}, {FIRST_UPLOADS_SQL}
SELECT bucket, object_key, octet_length(content) AS length
FROM files ANTI JOIN listings USING (bucket, object_key) WHERE length > 0
"""


def _replay_into_publisher(spark: SparkSession, data_dir: str) -> FilePublisher:
    topic = FolderTopic(spark, new_folder(spark, "topic"))
    publisher = FilePublisher(
        stage_csv_buckets(spark, data_dir), topic, new_folder(spark, "publisher")
    )
    replay_notifications(read_table(spark, data_dir, "queue_messages"), publisher.start)
    return publisher


def notifications_to_sma_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole chain from upload notices to the three moving-average tables."""
    topic = FolderTopic(spark, new_folder(spark, "topic"))
    pipeline = UploadPipeline(
        stage_csv_buckets(spark, data_dir), topic, new_folder(spark, "chain")
    )
    replay_notifications(read_table(spark, data_dir, "queue_messages"), pipeline.start)
    return pipeline.read()


LISTED_FILE_AVERAGES_SQL = (
    f"WITH {LISTED_UPLOADS_SQL}, {FILE_BARS_SQL}, {SMA_TABLES_SQL}"
)


def csv_files_to_sma_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the three moving-average tables from all CSV files in one batch."""
    return backfill_sma_tables(
        stage_csv_buckets(spark, data_dir), new_folder(spark, "averages")
    ).read()


FILE_AVERAGES_SQL = f"WITH {FIRST_UPLOADS_SQL}, {FILE_BARS_SQL}, {SMA_TABLES_SQL}"


def csv_files_to_stock_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a calendar report for each stock from the CSV files."""
    report = build_stock_reports(
        stage_csv_buckets(spark, data_dir), new_folder(spark, "reports")
    )
    return report.read().drop("n_rows")


FILE_REPORTS_SQL = f"""
WITH {FIRST_UPLOADS_SQL}, {FILE_BARS_SQL}, {PERIODS_SQL}
SELECT symbol, level, year, quarter, month, week, {CALENDAR_MEANS_SQL} FROM periods GROUP BY ALL
"""


def store_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into a new typed table with a surrogate key and a symbol length limit."""
    table = StockTable(spark, f"market_{uuid.uuid4().hex}", new_folder(spark, "market"))
    table.load(read_csv_bars(stage_csv_buckets(spark, data_dir)))
    return table.read()


STOCK_TABLE_SQL = f"""
WITH {FIRST_UPLOADS_SQL}, {FILE_BARS_SQL}
SELECT row_number() OVER (ORDER BY {FIELDS_SQL}) AS id, *
FROM bars WHERE length(symbol) <= {MAX_SYMBOL_LENGTH}
"""


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay uploads into a watched directory tree and return row and symbol counts per file."""
    objects = bucket_objects(spark, data_dir)
    buckets = Buckets.for_objects(
        uploads.get_first_uploads(objects), new_folder(spark, "buckets")
    )
    watcher = FolderWatcher(buckets, new_folder(spark, "watcher"))
    replay_uploads(objects, buckets, watcher.start)
    per_file = watcher.raw_rows.read().groupBy(*FILE_KEY)
    return per_file.agg(
        F.count("*").alias("n_rows"), F.count_distinct("symbol").alias("n_symbols")
    )


ROWS_PER_FILE_SQL = f"""
WITH {FIRST_UPLOADS_SQL}, {FILE_ROWS_SQL}
SELECT bucket, object_key, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols
FROM file_text GROUP BY ALL
"""


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header of each CSV upload and count its ragged rows and complete bars."""
    return uploads.audit_files(bucket_objects(spark, data_dir))


FILE_AUDIT_SQL = f"""
WITH files AS (SELECT * FROM bucket_objects WHERE lower(object_key) LIKE '%.csv'), {FILE_ROWS_SQL},
checked AS (SELECT *, {IS_COMPLETE_SQL} AS is_complete FROM file_rows)
SELECT version_id,
    list_has_all(h.names, ['Date', 'Volume'])
        AND list_has_any(h.names, ['Open', 'Open_rate'])
        AND list_has_any(h.names, ['High', 'High_rate'])
        AND list_has_any(h.names, ['Low', 'Low_rate'])
        AND list_has_any(h.names, ['Close', 'Close_rate'])
        AND list_has_any(h.names, ['AdjClose', 'Adj Close', 'AdjClose_rate']) AS header_ok,
    CASE WHEN list_contains(h.names, 'StockName') THEN 'column'
        WHEN h.symbol_tag IS NOT NULL THEN 'tag' ELSE 'none' END AS symbol_source,
    count(cells) AS n_rows, count(*) FILTER (len(cells) != len(h.names)) AS n_ragged,
    count(*) FILTER (is_complete) AS n_complete,
    min(trade_date) FILTER (is_complete) AS first_date,
    max(trade_date) FILTER (is_complete) AS last_date
FROM headers AS h LEFT JOIN checked USING (version_id) GROUP BY ALL
"""


def rewritten_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrections in rewritten files that are missed by reading each file only once."""
    return uploads.diff_rewritten_files(bucket_objects(spark, data_dir))


REWRITE_CHANGES_SQL = f"""
WITH files AS (
    SELECT *, row_number() OVER (file ORDER BY uploaded_at, version_id) AS upload_no,
        count(*) OVER file AS n_uploads
    FROM bucket_objects WHERE lower(object_key) LIKE '%.csv'
    WINDOW file AS (PARTITION BY bucket, object_key)
    QUALIFY n_uploads > 1 AND upload_no IN (1, n_uploads)
), {FILE_ROWS_SQL}
SELECT files.bucket, files.object_key, {FIELDS_SQL},
    IF(min(upload_no) > 1, 'added', 'removed') AS change
FROM file_rows JOIN files USING (version_id) WHERE {IS_COMPLETE_SQL}
GROUP BY ALL HAVING count(DISTINCT upload_no) = 1
"""


def apply_file_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply CSV rewrites to the SMA tables built from first uploads and return the changed rows."""
    buckets = stage_csv_buckets(spark, data_dir)
    job = FileAverages(spark, new_folder(spark, "averages"))
    job.rebuild(buckets)
    objects = filter_csv(bucket_objects(spark, data_dir))
    first_ids = uploads.get_first_uploads(objects).select("version_id")
    rewrites = materialize(
        uploads.get_latest_uploads(objects).join(first_ids, "version_id", "anti")
    )
    buckets.upload(rewrites)
    job.apply(replace(buckets, tags=rewrites), rewrites, load="rewrites")
    return job.tables.changes("rewrites")


REWRITTEN_AVERAGES_SQL = f"""
WITH files AS (
    SELECT *, row_number() OVER (file ORDER BY uploaded_at, version_id) = 1 AS is_old,
        row_number() OVER (file ORDER BY uploaded_at DESC, version_id DESC) = 1 AS is_new
    FROM bucket_objects WHERE lower(object_key) LIKE '%.csv'
    WINDOW file AS (PARTITION BY bucket, object_key)
), {FILE_ROWS_SQL}, states AS (
    SELECT {FIELDS_SQL}, bool_or(is_old) AS in_old, bool_or(is_new) AS in_new
    FROM file_rows JOIN files USING (version_id) WHERE {IS_COMPLETE_SQL} GROUP BY ALL
), bars AS (SELECT {FIELDS_SQL} FROM states WHERE in_new), {STACKED_SQL}, histories AS (
    SELECT *, list(hash({FIELDS_SQL})) OVER (
        PARTITION BY is_new, symbol ORDER BY {FIELDS_SQL} ROWS {max(PERIODS)} PRECEDING) AS past
    FROM (SELECT *, unnest([false, true]) AS is_new FROM states) WHERE IF(is_new, in_new, in_old)
), changes AS (
    SELECT period, {FIELDS_SQL}, in_old, in_new
    FROM (SELECT *, unnest({list(PERIODS)}) AS period FROM histories) GROUP BY ALL
    HAVING in_old != in_new OR count(DISTINCT IF(len(past) < period, [], past[-period:])) > 1
)
SELECT period, {FIELDS_SQL}, {", ".join(SMA_COLUMNS)},
    CASE WHEN NOT in_old THEN 'inserted' WHEN in_new THEN 'updated' ELSE 'deleted' END AS action
FROM changes LEFT JOIN stacked USING (period, {FIELDS_SQL})
"""


def reconcile_files_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the CSV files with the topic per stock to detect missing or altered bars."""
    return compare_sources(
        files=uploads.extract_uploaded_bars(bucket_objects(spark, data_dir)),
        topic=message_bars(read_topic_messages(spark, data_dir)),
    )


FILE_TOPIC_RECONCILIATION_SQL = f"""
WITH {FIRST_UPLOADS_SQL}, {FILE_BARS_SQL}, {MESSAGE_ROWS_SQL}
SELECT symbol, count(*) FILTER (in_files AND in_topic) AS n_both,
    count(*) FILTER (in_topic IS NULL) AS n_files_only,
    count(*) FILTER (in_files IS NULL) AS n_topic_only,
    min(trade_date) FILTER (in_files IS NULL OR in_topic IS NULL) AS first_mismatch_date
FROM (SELECT *, true AS in_files FROM bars)
FULL JOIN (SELECT DISTINCT {FIELDS_SQL}, true AS in_topic FROM arrivals) USING ({FIELDS_SQL})
GROUP BY symbol
"""
