"""Moving averages and crossover alerts, emitted in the same micro-batch as their input bar."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.functions.numbers import RELATIVE_TOLERANCE
from marketbars.operators.messages import message_bars
from marketbars.runtime import union_all
from marketbars.schema import (
    BAR_FIELDS,
    BAR_SCHEMA,
    MEASURES,
    PERIODS,
    WIDE_SMA_COLUMNS,
    WIDE_SMA_FIELDS,
    sma_column,
)
from marketbars.sources.tables import ParquetTable
from marketbars.streaming.in_order import (
    process_all_bars_with_state,
    process_bars_with_state,
    trailing_means,
    split_batch,
)
from marketbars.streaming.runner import (
    append_to_parquet,
    for_each_batch,
    with_cached_batch,
)


class LiveAverages:
    """Append each distinct bar on arrival, either with its moving averages or flagged as late.

    A bar is late if a previous bar for its symbol has the same or a later date. Late bars are
    excluded from all averages.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        schema = f"{BAR_SCHEMA}, is_late BOOLEAN, {WIDE_SMA_FIELDS}"
        self.table = ParquetTable(spark, f"{output}/averages", schema)

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        feature_schema = f"depth INT, {WIDE_SMA_FIELDS}"
        bars = process_all_bars_with_state(
            message_bars(messages),
            MEASURES,
            max(PERIODS),
            _compute_moving_averages,
            feature_schema,
        )
        return for_each_batch(
            bars, with_cached_batch(self._append), self.output, interval
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _append(self, batch_df: DataFrame, load: str) -> None:
        accepted_bars, late_bars = split_batch(batch_df)
        # NaN comes back from pandas as null; use depth to distinguish it from an incomplete window.
        sma_exprs = (
            f"IF(depth >= {period}, coalesce({name}, double('NaN')), NULL) AS {name}"
            for period in PERIODS
            for name in (sma_column(measure, period) for measure in MEASURES)
        )
        bars_with_sma = accepted_bars.selectExpr(
            *BAR_FIELDS, "false AS is_late", *sma_exprs
        )
        self.table.append(
            union_all([bars_with_sma, late_bars.withColumn("is_late", F.lit(True))]),
            load,
        )


@dataclass(frozen=True)
class CrossoverAlerts:
    """Append an alert as soon as a symbol's fast closing-price SMA crosses its slow SMA."""

    spark: SparkSession
    output: str
    fast: int = 20
    slow: int = 50

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        fast, slow = self.fast, self.slow

        def compute_features(
            count: int, closes: np.ndarray, last_sign: int
        ) -> tuple[dict, int]:
            means = [
                trailing_means(closes, period, count)[:, 0] for period in (fast, slow)
            ]
            crossovers, last_sign = _detect_crossovers(*means, last_sign)
            return {"turn": crossovers, "fast": means[0], "slow": means[1]}, last_sign

        feature_schema = "turn INT, fast DOUBLE, slow DOUBLE"
        bars = process_bars_with_state(
            message_bars(messages),
            ["close"],
            max(fast, slow),
            compute_features,
            feature_schema,
        )
        alerts = bars.where("turn != 0").selectExpr(
            "message_id",
            "symbol",
            "trade_date",
            "IF(turn > 0, 'up', 'down') AS direction",
            f"fast AS {sma_column('close', fast)}",
            f"slow AS {sma_column('close', slow)}",
        )
        return append_to_parquet(alerts, self.output, "alerts", interval)

    def read(self) -> DataFrame:
        sma_fields = ", ".join(
            f"{sma_column('close', period)} DOUBLE" for period in (self.fast, self.slow)
        )
        schema = f"message_id BIGINT, symbol STRING, trade_date DATE, direction STRING, {sma_fields}"
        return self.spark.read.schema(schema).parquet(f"{self.output}/alerts")


def _compute_moving_averages(
    count: int, values: np.ndarray, memo: int
) -> tuple[dict, int]:
    means = np.hstack([trailing_means(values, period, count) for period in PERIODS])
    history_lengths = np.arange(len(values) - count, len(values)) + 1
    return {"depth": history_lengths, **dict(zip(WIDE_SMA_COLUMNS, means.T))}, memo


def _detect_crossovers(
    fast_sma: np.ndarray, slow_sma: np.ndarray, last_sign: int
) -> tuple[np.ndarray, int]:
    """Return a signal per bar (1 up, -1 down, 0 none) and the last nonzero sign of fast - slow."""
    has_sign = ~(np.isnan(fast_sma) | np.isnan(slow_sma))
    has_sign &= ~np.isclose(fast_sma, slow_sma, rtol=RELATIVE_TOLERANCE, atol=0)
    signs = np.append(last_sign, np.where(fast_sma > slow_sma, 1, -1)[has_sign])
    crossovers = np.zeros(len(fast_sma), int)
    crossovers[has_sign] = np.where(signs[1:] == -signs[:-1], signs[1:], 0)
    return crossovers, signs[-1]
