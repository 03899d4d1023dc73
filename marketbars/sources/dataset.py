"""Schemas and readers for the input tables, each stored as one Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

from marketbars.runtime import repartition_if_small
from marketbars.schema import BAR_SCHEMA

MESSAGE_SCHEMA = (
    "message_id BIGINT, published_at TIMESTAMP, message_key BINARY, payload BINARY"
)
NOTIFICATION_SCHEMA = "notice_id STRING, sent_at TIMESTAMP, body STRING"
REQUEST_SCHEMA = "request_id BIGINT, requested_at TIMESTAMP, caller STRING, route STRING, stockname STRING"
UPLOAD_LOG_SCHEMA = "version_id STRING, uploaded_at TIMESTAMP"

SCHEMAS = {
    "stock_bars": f"bar_id BIGINT, {BAR_SCHEMA}, loaded_at TIMESTAMP",
    "bar_messages": MESSAGE_SCHEMA,
    "bucket_objects": (
        "version_id STRING, bucket STRING, object_key STRING, uploaded_at TIMESTAMP, "
        "symbol_tag STRING, content BINARY"
    ),
    "queue_messages": NOTIFICATION_SCHEMA,
    "lookup_requests": REQUEST_SCHEMA,
    "trading_days": "trade_date DATE, closes_at TIMESTAMP",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table that is expensive to parse, repartitioning small inputs to use all cores."""
    return repartition_if_small(read_table(spark, data_dir, name))
