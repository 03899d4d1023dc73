"""Stream the topic into a table of typed, complete, deduplicated bars."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.functions.calendar import MICROS_PER_DAY
from marketbars.operators.messages import message_bars
from marketbars.schema import BAR_FIELDS, BAR_SCHEMA
from marketbars.streaming.repeats import deduplicate_by_key, deduplicate_within_chunks
from marketbars.streaming.runner import append_to_parquet

# Watermarks start at the Unix epoch. Offset dates by this many days so pre-1970 bars are not late.
_EPOCH_ORDINAL = date(1970, 1, 1).toordinal()


def deduplicate_bars(
    messages: DataFrame, lateness_days: int | None = None
) -> DataFrame:
    """Return a stream of distinct complete bars, each emitted in the batch where it first appears.

    If ``lateness_days`` is set, bars at least that much older than the latest date seen are
    dropped and evicted from state, which bounds the state size. Otherwise no watermark is applied.
    """
    bars = message_bars(messages).select(*BAR_FIELDS)
    if lateness_days is None:
        return deduplicate_by_key(bars, BAR_FIELDS)
    event_time = F.timestamp_micros(
        (F.unix_date("trade_date") + _EPOCH_ORDINAL) * MICROS_PER_DAY
    )
    return (
        deduplicate_within_chunks(bars, BAR_FIELDS)
        .withColumn("event_time", event_time)
        .withWatermark("event_time", f"{lateness_days} days")
        .dropDuplicates()
        .drop("event_time")
    )


@dataclass(frozen=True)
class CleanBars:
    """Append the topic's distinct complete bars to a table."""

    spark: SparkSession
    output: str
    lateness_days: int | None = None

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        bars = deduplicate_bars(messages, self.lateness_days)
        return append_to_parquet(bars, self.output, "bars", interval)

    def read(self) -> DataFrame:
        return self.spark.read.schema(BAR_SCHEMA).parquet(f"{self.output}/bars")
