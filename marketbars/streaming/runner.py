"""Start streaming queries. Each job checkpoints to ``<output>/checkpoint``, next to its tables.

Without an ``interval``, a job processes all available input and stops. With one, such as
``"1 minute"``, it keeps running and triggers at that interval.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketbars.runtime import cached, default_settings, is_local, scratch_space

BatchHandler = Callable[[DataFrame, str], bool | None]

# State grows with the number of bars, so use RocksDB to keep it on executor disks, off the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


def for_each_batch(
    df: DataFrame,
    handler: BatchHandler,
    output: str,
    interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``handler(batch, load_id)`` on every micro-batch.

    The handler must return False if it did not consume the batch.

    ``load_id`` identifies the batch. It is stable across replays after a failure and unique across
    streams, so tables can use it to make writes idempotent.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_space(spark):
            if handler(batch, f"{query_id}-{batch_id}") is False:
                # Force evaluation: state is only committed once the whole batch has been processed.
                batch.write.format("noop").mode("append").save()

    with _stream_defaults(df.sparkSession):
        return (
            _writer(df, output, interval)
            .outputMode(mode)
            .foreachBatch(process_batch)
            .start()
        )


def with_cached_batch(handler: BatchHandler) -> BatchHandler:
    """Wrap a handler to cache each batch for repeated reads and skip empty batches."""

    def wrapper(batch: DataFrame, load_id: str) -> None:
        with cached(batch):
            if batch.count():
                handler(batch, load_id)

    return wrapper


def append_to_parquet(
    df: DataFrame, output: str, table: str, interval: str | None = None
) -> StreamingQuery:
    """Append the stream to the Parquet directory ``<output>/<table>``, exactly once."""
    with _stream_defaults(df.sparkSession):
        return (
            _writer(df, output, interval).format("parquet").start(f"{output}/{table}")
        )


def _stream_defaults(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that applies the default streaming settings.

    A query copies the session settings at startup and never coalesces its state partitions.
    """
    local_settings = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism
    }
    return default_settings(
        spark, STATE_SETTINGS | (local_settings if is_local(spark) else {})
    )


def _writer(df: DataFrame, output: str, interval: str | None) -> DataStreamWriter:
    writer = df.writeStream.option("checkpointLocation", f"{output}/checkpoint")
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True)
