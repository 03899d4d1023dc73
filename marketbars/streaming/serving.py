"""Small serving tables for dashboards and models, maintained by streaming upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.operators.calendar_reports import (
    MEAN_FIELDS,
    PERIOD_FIELDS,
    PERIOD_KEY,
    bar_total_aggregates,
    aggregate_by_level,
    with_calendar,
    with_means,
)
from marketbars.operators.messages import message_bars
from marketbars.schema import ARRIVAL_ORDER, BAR_SCHEMA, MEASURES
from marketbars.sources.tables import ParquetTable
from marketbars.streaming.clean_bars import deduplicate_bars
from marketbars.streaming.runner import for_each_batch


class LiveCalendarReport:
    """Maintain the calendar report over all distinct bars. Late bars update their own periods."""

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        schema = f"{PERIOD_FIELDS}, n_bars BIGINT, {MEAN_FIELDS}"
        self.table = ParquetTable(spark, f"{output}/report", schema, PERIOD_KEY)

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        totals = aggregate_by_level(
            with_calendar(deduplicate_bars(messages)), bar_total_aggregates()
        )
        report = with_means(totals).withColumnRenamed("n_rows", "n_bars")
        return for_each_batch(
            report, self.table.upsert, self.output, interval, mode="update"
        )

    def read(self) -> DataFrame:
        return self.table.read()


class LatestBars:
    """Maintain each stock's latest bar by trade date, breaking ties by latest publication."""

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        schema = f"{BAR_SCHEMA}, message_id BIGINT, published_at TIMESTAMP"
        self.table = ParquetTable(spark, f"{output}/latest_bars", schema, ["symbol"])

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        latest_bar = F.max(F.struct("trade_date", *ARRIVAL_ORDER, *MEASURES)).alias(
            "newest"
        )
        bars = (
            message_bars(messages)
            .groupBy("symbol")
            .agg(latest_bar)
            .select("symbol", "newest.*")
        )
        return for_each_batch(
            bars, self.table.upsert, self.output, interval, mode="update"
        )

    def read(self) -> DataFrame:
        return self.table.read()
