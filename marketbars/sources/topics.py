"""Topics for JSON bar messages, backed by Kafka or by a directory that emulates it.

Producers supply a ``message_key`` and a ``payload``. Consumers receive both as bytes, along with
``published_at`` and ``message_id``, which together identify a message and define arrival order.
"""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from marketbars.sources.inbox import OrderedInbox

KAFKA_SCHEME = "kafka://"
MESSAGES_PER_BATCH = 10_000_000

_KEY_AND_VALUE = (
    "CAST(message_key AS BINARY) AS key",
    "CAST(payload AS BINARY) AS value",
)
_PARTITION_BITS = 16


class Topic(Protocol):
    """The interface that jobs use to publish and consume messages."""

    def publish(self, messages: DataFrame, load: str | None = None) -> None:
        """Publish messages. ``load`` is an optional idempotency key for detecting retries."""

    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def subscribe(self) -> DataFrame:
        """Return a streaming DataFrame of messages, starting from the earliest offset."""


class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector."""

    def __init__(
        self, spark: SparkSession, servers: str, name: str, options: Mapping[str, str]
    ):
        self.spark = spark
        self.write_options = {
            "kafka.bootstrap.servers": servers,
            "topic": name,
            **options,
        }
        self.read_options = {
            "kafka.bootstrap.servers": servers,
            "subscribe": name,
            "startingOffsets": "earliest",
            # Reduce skew by letting Spark split a high-volume stock's partition across tasks.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **options,
        }

    def publish(self, messages: DataFrame, load: str | None = None) -> None:
        records = messages.selectExpr(*_KEY_AND_VALUE)
        records.write.format("kafka").options(**self.write_options).save()

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(**self.read_options)
        return from_kafka_records(reader.load())

    def subscribe(self) -> DataFrame:
        stream_options = {
            "maxOffsetsPerTrigger": MESSAGES_PER_BATCH,
            **self.read_options,
        }
        reader = self.spark.readStream.format("kafka").options(**stream_options)
        return from_kafka_records(reader.load())


class FolderTopic:
    """A directory of Parquet files with Kafka's columns. A named load is published only once.

    Loads become visible atomically, and subscribers receive messages in arrival order. Existing
    ``published_at`` and ``message_id`` values, such as those from an archive, are preserved.
    """

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        schema = "key BINARY, value BINARY, timestamp TIMESTAMP, offset BIGINT"
        self.records = OrderedInbox(spark, path, schema, order=("timestamp", "offset"))
        self.options = options or {}

    def publish(self, messages: DataFrame, load: str | None = None) -> None:
        is_new = "published_at" not in messages.columns
        if is_new:
            metadata = ("now() AS timestamp", "monotonically_increasing_id() AS offset")
        else:
            metadata = ("published_at AS timestamp", "message_id AS offset")
        self.records.deliver(
            messages.selectExpr(*_KEY_AND_VALUE, *metadata), load, is_sorted=is_new
        )

    def read(self) -> DataFrame:
        return _select_message_columns(self.records.read(), "offset")

    def subscribe(self) -> DataFrame:
        return _select_message_columns(self.records.stream(**self.options), "offset")


def open_topic(
    spark: SparkSession, location: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Open a ``KafkaTopic`` for ``kafka://<servers>/<name>``, or a ``FolderTopic`` otherwise."""
    if not location.startswith(KAFKA_SCHEME):
        return FolderTopic(spark, location, options)
    servers, _, name = location.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {KAFKA_SCHEME}<servers>/<topic>, got {location!r}")
    return KafkaTopic(spark, servers, name, options or {})


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. IDs are unique per topic and increase per partition."""
    return _select_message_columns(
        records, f"shiftleft(offset, {_PARTITION_BITS}) + partition"
    )


def as_text(messages: DataFrame) -> DataFrame:
    """Decode the message key and payload as UTF-8 strings."""
    return messages.selectExpr("CAST(message_key AS STRING)", "CAST(payload AS STRING)")


def _select_message_columns(records: DataFrame, message_id_expr: str) -> DataFrame:
    return records.selectExpr(
        f"{message_id_expr} AS message_id",
        "timestamp AS published_at",
        "key AS message_key",
        "value AS payload",
    )
