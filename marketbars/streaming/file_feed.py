"""Streaming jobs that monitor buckets through their notification queue or by directory listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.functions.object_keys import is_csv, sequencer_sort_key
from marketbars.operators.csv_rows import encode_row_messages, parse_text_rows
from marketbars.operators.notifications import (
    REJECTS_SCHEMA,
    is_creation,
    is_removal,
    explode_notifications,
    extract_records,
)
from marketbars.operators.numbering import number_rows
from marketbars.runtime import run_in_parallel, materialize, scratch_space
from marketbars.schema import FILE_FIELDS, FILE_KEY, TEXT_COLUMNS
from marketbars.sources.buckets import Buckets
from marketbars.sources.tables import ACTION, DELETED, UPDATED, ParquetTable
from marketbars.sources.topics import Topic
from marketbars.streaming.repeats import deduplicate_by_key
from marketbars.streaming.runner import BatchHandler, for_each_batch, with_cached_batch


class FileMonitor:
    """Record each notified CSV file once in ``manifest``, and invalid notifications in ``rejects``.

    ``on_new_files(files, load)`` is called with the files each batch adds to the manifest.
    """

    def __init__(
        self, spark: SparkSession, output: str, on_new_files: BatchHandler | None = None
    ):
        self.output = output
        self.on_new_files = on_new_files
        self.manifest = ParquetTable(spark, f"{output}/manifest", FILE_FIELDS)
        self.rejects = ParquetTable(spark, f"{output}/rejects", REJECTS_SCHEMA)

    def start(
        self, notifications: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        is_rejected = F.col("reason").isNotNull()
        is_csv_creation = is_creation() & is_csv(F.col("object_key"))
        records = (
            explode_notifications(notifications)
            .filter(is_rejected | is_csv_creation)
            .select(
                *(
                    F.when(is_rejected, F.col(name)).alias(name)
                    for name in self.rejects.columns
                ),
                *(F.when(~is_rejected, F.col(name)).alias(name) for name in FILE_KEY),
            )
        )
        new_records = deduplicate_by_key(records, ["notice_id", "record_no", *FILE_KEY])
        return for_each_batch(
            new_records, with_cached_batch(self._record), self.output, interval
        )

    def _record(self, batch_df: DataFrame, load: str) -> None:
        files = batch_df.filter("reason IS NULL").select(*FILE_KEY)
        steps = [
            lambda: self.manifest.append(files, load),
            lambda: self.rejects.append(batch_df.filter("reason IS NOT NULL"), load),
        ]
        if self.on_new_files:
            steps.append(lambda: self.on_new_files(files, load))
        run_in_parallel(batch_df.sparkSession, *steps)


class FilePublisher:
    """Publish every row of each notified CSV file once, as a JSON message.

    Files that have a notification but do not exist are recorded in the ``missing`` table.
    """

    def __init__(self, buckets: Buckets, topic: Topic, output: str):
        self.buckets = buckets
        self.topic = topic
        self.monitor = FileMonitor(buckets.spark, output, on_new_files=self._publish)
        self.missing = ParquetTable(buckets.spark, f"{output}/missing", FILE_FIELDS)
        schema = f"{FILE_FIELDS}, length BIGINT"
        self.recovered = ParquetTable(buckets.spark, f"{output}/recovered", schema)

    def start(
        self, notifications: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return self.monitor.start(notifications, interval)

    def sweep(self, load: str) -> None:
        """List the buckets and publish files that had no valid notification or arrived after it.

        The files are recorded in the ``recovered`` table. Run this while the stream is stopped.
        """
        if self.recovered.has(load):
            return
        with scratch_space(self.buckets.spark):
            published_files = self.monitor.manifest.read().join(
                self.missing.read(), list(FILE_KEY), "anti"
            )
            non_empty_files = self.buckets.csv_files().filter("length > 0")
            unpublished_files = non_empty_files.join(
                published_files, list(FILE_KEY), "anti"
            )
            files = materialize(
                self._not_recovered(unpublished_files.dropna(subset="bucket"))
            )
            self.topic.publish(encode_row_messages(self.buckets.pieces(files)), load)
            self.recovered.append(files, load)

    def _not_recovered(self, files: DataFrame) -> DataFrame:
        return files.join(self.recovered.read(), list(FILE_KEY), "anti")

    def _publish(self, new_files: DataFrame, load: str) -> None:
        """Publish the files' rows, then record any missing files.

        ``missing`` is written last, so it also serves as a commit marker: on replay, it confirms
        that the broker already has the messages.
        """
        if not self.missing.has(load):
            files = self.buckets.look_up(self._not_recovered(new_files))
            self.topic.publish(encode_row_messages(self.buckets.pieces(files)), load)
            self.missing.append(files.filter("length IS NULL"), load)


class FolderWatcher:
    """Append the rows of each new CSV file to ``raw_rows`` as strings, with their source file.

    The ``files`` table tracks every file discovered so far, so discovery does not depend on
    modification times or naming patterns, and overwritten files are not reprocessed. New files
    are ingested ``files_per_load`` at a time, and only unfinished loads are retried on failure.
    """

    def __init__(self, buckets: Buckets, output: str, files_per_load: int = 100_000):
        self.buckets = buckets
        self.output = output
        self.files_per_load = files_per_load
        schema = ", ".join(
            [FILE_FIELDS, *(f"{name} STRING" for name in TEXT_COLUMNS.values())]
        )
        self.raw_rows = ParquetTable(buckets.spark, f"{output}/raw_rows", schema)
        listing_schema = f"{FILE_FIELDS}, path STRING, length BIGINT, number BIGINT"
        self.files = ParquetTable(buckets.spark, f"{output}/files", listing_schema)

    def start(self, interval: str | None = None) -> StreamingQuery:
        # Spark's built-in file source lists files on the driver and skips names like _a.csv, so
        # use a rate stream purely to trigger batches.
        trigger_source = self.buckets.spark.readStream.format("rate-micro-batch")
        trigger_source = trigger_source.load(rowsPerBatch=1, numPartitions=1)
        return for_each_batch(trigger_source, self._ingest, self.output, interval)

    def _ingest(self, _: DataFrame, load: str) -> None:
        if not self.files.has(load):
            listed_files = self.buckets.csv_files().alias("found")
            known_files = self.files.read().alias("known")
            join_condition = F.expr(
                " AND ".join(f"found.{key} <=> known.{key}" for key in FILE_KEY)
            )
            new_files = number_rows(
                listed_files.join(known_files, join_condition, "anti"),
                ["path"],
                "number",
                start=0,
            )
            if new_files.isEmpty():
                return
            self.files.append(new_files, load)
        new_files = self.files.changes(load)
        for offset in range(0, new_files.count(), self.files_per_load):
            file_batch = new_files.filter(
                F.col("number").between(offset, offset + self.files_per_load - 1)
            )
            self.raw_rows.append(
                parse_text_rows(self.buckets.pieces(file_batch)), f"{load}-{offset}"
            )
        self.files.compact_if_due()


class BucketInventory:
    """Maintain the ``objects`` table of current bucket contents using only notifications.

    Streaming state also retains the latest event of each deleted object as a tombstone, so a late
    creation notification cannot reinsert it.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        schema = f"{FILE_FIELDS}, version_id STRING, size BIGINT"
        self.objects = ParquetTable(spark, f"{output}/objects", schema, FILE_KEY)

    def start(
        self, notifications: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        event = F.struct(
            sequencer_sort_key(F.col("sequencer")).alias("rank"),
            is_removal().alias("is_removal"),
            "version_id",
            "size",
        )
        action = F.when(F.col("deciding.is_removal"), DELETED).otherwise(UPDATED)
        changes = (
            extract_records(notifications)
            .filter(is_creation() | is_removal())
            .dropna(subset=FILE_KEY)
            .groupBy(*FILE_KEY)
            .agg(F.max(event).alias("deciding"))
            .select(
                *FILE_KEY, "deciding.version_id", "deciding.size", action.alias(ACTION)
            )
        )
        return for_each_batch(
            changes, self.objects.upsert, self.output, interval, mode="update"
        )
