"""Process a message backlog in fixed-size batches and log statistics for each batch."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators.messages import message_bars
from marketbars.operators.notifications import csv_creations
from marketbars.runtime import materialize, scratch_space
from marketbars.schema import ARRIVAL_ORDER, BAR_SCHEMA, FILE_FIELDS
from marketbars.sources.dataset import MESSAGE_SCHEMA, NOTIFICATION_SCHEMA
from marketbars.sources.inbox import OrderedInbox
from marketbars.sources.tables import ParquetTable
from marketbars.streaming.runner import for_each_batch

_BATCH_LOG_SCHEMA = (
    "source STRING, batch_no INT, n_messages BIGINT, first_at TIMESTAMP, last_at TIMESTAMP, "
    "n_new BIGINT"
)
_LEAST_FILE_ROWS = 3_000
_MAX_FILES = 1_000


class MessageSource(NamedTuple):
    """A message source's schema, sort columns (timestamp first) and item extraction settings."""

    name: str
    schema: str
    order: Sequence[str]
    items_of: Callable[[DataFrame], DataFrame]
    item_schema: str
    item_partitions: Mapping[str, str]


QUEUE_SOURCE = MessageSource(
    "queue",
    NOTIFICATION_SCHEMA,
    ("sent_at", "notice_id"),
    csv_creations,
    FILE_FIELDS,
    {},
)
TOPIC_SOURCE = MessageSource(
    "topic",
    MESSAGE_SCHEMA,
    ARRIVAL_ORDER,
    message_bars,
    BAR_SCHEMA,
    {"year": "year(trade_date)"},
)


class BacklogConsumer:
    """Consume messages in order, ``batch_limit`` at a time, and append new records to ``items``.

    Items are created CSV files for the queue source and complete bars for the topic source.
    Messages are first staged in a spool directory, in files sized to form exact batches. A later
    run with the same ``output`` resumes from those files, so it must use the same limit.
    """

    def __init__(
        self, spark: SparkSession, source: MessageSource, output: str, batch_limit: int
    ):
        self.spark = spark
        self.source = source
        self.batch_limit = batch_limit
        self.folder = f"{output}/{source.name}"
        self.spool = OrderedInbox(
            spark, f"{self.folder}/spool", source.schema, source.order
        )
        self.ledger = ParquetTable(spark, f"{self.folder}/ledger", _BATCH_LOG_SCHEMA)
        self.items = ParquetTable(
            spark,
            f"{self.folder}/items",
            source.item_schema,
            partition_by=source.item_partitions,
        )

    def work_off(self, messages: DataFrame, last_batch: int | None = None) -> None:
        """Process the entire backlog, or pause after batch number ``last_batch``."""
        load = f"batches-of-{self.batch_limit}"
        if not (self.spool.is_unused() or self.spool.has(load)):
            raise ValueError(
                f"the backlog in {self.folder} was begun with another batch limit"
            )
        n_files = min(self.batch_limit // _LEAST_FILE_ROWS + 1, _MAX_FILES)
        with scratch_space(self.spark):
            self.spool.deliver_batches(messages, load, self.batch_limit, n_files)
        is_paused = False

        def process_or_pause(batch_df: DataFrame, load: str) -> None:
            nonlocal is_paused
            batch_no = int(load.rpartition("-")[2]) + 1
            is_paused = last_batch is not None and batch_no > last_batch
            if is_paused:
                # Failing a batch is the only way to stop a stream at an exact position.
                # The next run resumes from this batch.
                raise InterruptedError(f"paused before batch {batch_no}, as asked")
            self._take(batch_df, batch_no, load)

        stream = self.spool.stream(maxFilesPerTrigger=n_files)
        try:
            for_each_batch(stream, process_or_pause, self.folder).awaitTermination()
        except StreamingQueryException:
            if not is_paused:
                raise

    def _take(self, batch_df: DataFrame, batch_no: int, load: str) -> None:
        batch_items = materialize(
            self.source.items_of(batch_df).select(*self.items.columns).distinct()
        )
        self.items.append(
            batch_items.subtract(self.items.read(before=load, near=batch_items)), load
        )
        timestamp_col = self.source.order[0]
        batch_stats = batch_df.agg(
            F.lit(self.source.name).alias("source"),
            F.lit(batch_no).alias("batch_no"),
            F.count("*").alias("n_messages"),
            F.min(timestamp_col).alias("first_at"),
            F.max(timestamp_col).alias("last_at"),
            F.lit(self.items.changes(load).count()).cast("bigint").alias("n_new"),
        )
        self.ledger.append(batch_stats, load)
        self.items.compact_if_due()
