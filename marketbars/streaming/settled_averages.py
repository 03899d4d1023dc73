"""Moving averages that allow for late-arriving bars and are never revised once emitted.

Spark's watermark is global, and its state store keeps all state for a key in one task. This job
needs a watermark per stock, based on its latest trade date, and a hot stock can have any number of
pending bars. Pending bars are therefore buffered in a table, along with the most recently emitted
bars needed for the lookback window.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.operators.delivery import deadline
from marketbars.operators.joins import join_lookup
from marketbars.operators.messages import message_bars
from marketbars.operators.series import Series
from marketbars.operators.trailing import batched_means
from marketbars.runtime import (
    run_in_parallel,
    materialize,
    scratch_space,
    symbol_buckets,
    union_all,
)
from marketbars.schema import (
    ARRIVAL_ORDER,
    BAR_FIELDS,
    BAR_SCHEMA,
    DAY_KEY,
    PERIODS,
    WIDE_SMA_FIELDS,
)
from marketbars.sources.tables import ACTION, DELETED, INSERTED, UPDATED, ParquetTable
from marketbars.streaming.runner import for_each_batch

_LOOKBACK_BARS = max(PERIODS) - 1


class SettledAverages:
    """Append each bar with its moving averages once no late-arriving bar can precede it.

    A message is dropped if its trade date is ``lateness_days`` or more behind that of an earlier
    message for the same stock.
    """

    def __init__(self, spark: SparkSession, output: str, lateness_days: int = 2):
        if lateness_days < 1:
            raise ValueError(
                f"the lateness must be at least one day, got {lateness_days}"
            )
        self.spark = spark
        self.output = output
        self.lateness_days = lateness_days
        self.table = ParquetTable(
            spark, f"{output}/averages", f"{BAR_SCHEMA}, {WIDE_SMA_FIELDS}"
        )
        schema = f"{BAR_SCHEMA}, is_released BOOLEAN"
        buckets = symbol_buckets(spark)
        self.held = ParquetTable(
            spark, f"{output}/held_bars", schema, BAR_FIELDS, buckets
        )

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        return for_each_batch(
            message_bars(messages), self._advance, self.output, interval
        )

    def finish(self, load_id: str = "end-of-input") -> None:
        """Flush all pending bars. Call this only after the stream has stopped permanently."""
        with scratch_space(self.spark):
            buffered_bars = materialize(self.held.read(before=load_id)).withColumn(
                "is_final", F.lit(True)
            )
            self._release(Series.of(buffered_bars, lambda bars: bars), load_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def _advance(self, batch: DataFrame, load_id: str) -> None:
        new_bars = materialize(batch)
        symbols = materialize(new_bars.select("symbol").distinct())
        candidate_bars = self.held.read(before=load_id, near=symbols)
        buffered_bars = materialize(
            join_lookup(candidate_bars, symbols, ["symbol"], "semi")
        )
        # Buffered bars have null arrival columns, so they sort before all new messages.
        bars = union_all([new_bars, buffered_bars])
        self._release(
            Series.of(bars, self._in_time, prepare_long=self._in_time_by_day), load_id
        )

    def _in_time(self, bars: DataFrame) -> DataFrame:
        """Drop late bars for stocks that fit in one task, sharing the moving averages' shuffle."""
        by_arrival = Window.partitionBy("symbol").orderBy(*ARRIVAL_ORDER)
        full_window = by_arrival.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        max_date = F.max("trade_date")
        with_max_dates = bars.withColumns(
            {"seen": max_date.over(by_arrival), "newest": max_date.over(full_window)}
        )
        return self._kept(
            with_max_dates, F.datediff("seen", "trade_date") < self.lateness_days
        )

    def _in_time_by_day(self, bars: DataFrame) -> DataFrame:
        """Drop late bars for hot stocks using ``deadline``, the arrival that finalized each date."""
        bars = bars.withColumn("arrival", F.struct(*ARRIVAL_ORDER))
        first_arrivals = bars.groupBy(*DAY_KEY).agg(F.min("arrival").alias("first"))
        deadlines = first_arrivals.select(
            *DAY_KEY,
            deadline("first", self.lateness_days).alias("deadline"),
            F.max("trade_date").over(Window.partitionBy("symbol")).alias("newest"),
        )
        is_on_time = F.expr("deadline IS NULL OR arrival < deadline")
        return self._kept(join_lookup(bars, deadlines, DAY_KEY), is_on_time)

    def _kept(self, bars: DataFrame, is_on_time: Column) -> DataFrame:
        """Deduplicate buffered and on-time bars, and flag those finalized by the stock's watermark."""
        is_final = F.datediff("newest", "trade_date") >= self.lateness_days
        grouped_bars = bars.filter(
            is_on_time | F.col("is_released").isNotNull()
        ).groupBy(*BAR_FIELDS)
        return grouped_bars.agg(
            F.bool_or(is_final).alias("is_final"),
            F.bool_or("is_released").alias("is_released"),
        )

    def _release(self, bars: Series, load_id: str) -> None:
        """Append newly finalized bars and buffer those needed for later moving averages."""

        def add_means_and_expiry(df: DataFrame, window: WindowSpec) -> DataFrame:
            is_expired = F.lead("is_final", _LOOKBACK_BARS, False).over(window)
            return batched_means(df.withColumn("is_spent", is_expired), window)

        # Only previously buffered bars have a non-null is_released.
        is_new = F.col("is_released").isNull()
        should_emit = F.col("is_final") & ~F.col("is_released").eqNullSafe(True)
        action = (
            F.when(is_new, F.when(~F.col("is_spent"), INSERTED))
            .when(F.col("is_spent"), DELETED)
            .otherwise(UPDATED)
        )
        series = bars.slide(
            add_means_and_expiry, before=_LOOKBACK_BARS, after=_LOOKBACK_BARS
        )
        changed_bars = materialize(
            series.rows().filter(should_emit | is_new | F.col("is_spent"))
        )
        buffer_changes = changed_bars.withColumn(ACTION, action).withColumn(
            "is_released", F.col("is_final")
        )
        run_in_parallel(
            self.spark,
            lambda: self.table.append(changed_bars.filter(should_emit), load_id),
            lambda: self.held.upsert(buffer_changes.dropna(subset=ACTION), load_id),
        )
