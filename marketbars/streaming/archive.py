"""Durable archive of the raw topic, from which any table can be rebuilt."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketbars.sources.dataset import MESSAGE_SCHEMA
from marketbars.streaming.runner import append_to_parquet


@dataclass(frozen=True)
class TopicArchive:
    """Append every raw message to a Parquet table exactly once."""

    spark: SparkSession
    output: str

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        return append_to_parquet(messages, self.output, "messages", interval)

    def read(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(f"{self.output}/messages")
