"""Forecast each stock's next close with an online regression model.

Each accepted bar completes a training example: the trend features of the stock's previous bar and
the log return since that bar. Forecasts use the least-squares fit to all examples published before
the bar's UTC day. This prevents look-ahead bias and makes the result independent of batch
boundaries and restarts.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.functions.calendar import utc_day
from marketbars.functions.numbers import is_finite
from marketbars.models.features import TREND_FEATURES
from marketbars.models.least_squares import LeastSquares, prediction
from marketbars.models.price_models import MIN_TRAINING_EXAMPLES
from marketbars.operators.joins import join_lookup
from marketbars.operators.messages import message_bars
from marketbars.runtime import union_all
from marketbars.schema import BAR_SCHEMA, PERIODS
from marketbars.sources.tables import ParquetTable
from marketbars.streaming.in_order import (
    process_all_bars_with_state,
    trailing_means,
    split_batch,
)
from marketbars.streaming.runner import for_each_batch, with_cached_batch

_REGRESSION = LeastSquares([f"last_{name}" for name in TREND_FEATURES], "move")
_TOTAL_COLUMNS = [*_REGRESSION.moment_columns, "n_examples"]
_FORECAST_SCHEMA = (
    f"message_id BIGINT, {BAR_SCHEMA}, forecast DOUBLE, n_examples BIGINT"
)


class OnlineForecast:
    """Append every distinct bar with a forecast of the next close.

    The model is stored as daily sufficient statistics in the ``moments`` table. Until there are
    enough training examples, the forecast equals the close. A moving average with an incomplete
    window gives a trend of zero. Bars that do not advance their stock's date, or lack a finite,
    positive close, have no moving averages: their forecast is the close, and ``message_id`` and
    ``n_examples`` are null.

    A log return or trend far beyond ``outlier_scale`` is treated as a stock split or a bad print.
    These outliers are down-weighted in training, and their forecasts shrink towards the close.
    """

    def __init__(self, spark: SparkSession, output: str, outlier_scale: float = 0.4):
        self.output = output
        self.outlier_scale = outlier_scale
        self.forecasts = ParquetTable(spark, f"{output}/forecasts", _FORECAST_SCHEMA)
        fields = ", ".join(f"{name} DOUBLE" for name in _TOTAL_COLUMNS)
        self.moments = ParquetTable(spark, f"{output}/moments", f"day DATE, {fields}")

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        has_valid_close = is_finite(F.col("close")) & (F.col("close") > 0)
        derived_columns = (
            *TREND_FEATURES,
            *_REGRESSION.features,
            _REGRESSION.target,
            "weight",
            "trust",
        )
        fields = ", ".join(f"{name} DOUBLE" for name in derived_columns)
        compute_features = partial(_compute_features_and_target, self.outlier_scale)
        bars = message_bars(messages)
        bars = process_all_bars_with_state(
            bars, ["close"], max(PERIODS), compute_features, fields, has_valid_close
        )
        return for_each_batch(
            bars, with_cached_batch(self._advance), self.output, interval
        )

    def read(self) -> DataFrame:
        return self.forecasts.read()

    def _advance(self, batch: DataFrame, load_id: str) -> None:
        accepted_bars, skipped_bars = split_batch(
            batch.withColumn("day", utc_day(F.col("published_at")))
        )
        n_examples = F.count("move").alias("n_examples")
        batch_moments = accepted_bars.groupBy("day").agg(
            *_REGRESSION.moments("weight"), n_examples
        )
        all_moments = union_all([self.moments.read(before=load_id), batch_moments])
        totals = (F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
        self.moments.replace(all_moments.groupBy("day").agg(*totals), load_id)

        is_trained = F.col("n_examples") >= MIN_TRAINING_EXAMPLES
        log_return = F.when(
            is_trained, F.col("trust") * prediction(TREND_FEATURES)
        ).otherwise(0.0)
        bars_with_model = join_lookup(
            accepted_bars, _fit_daily_models(self.moments.read()), ["day"]
        )
        forecast = F.col("close") * F.exp(log_return)
        self.forecasts.append(
            union_all([bars_with_model, skipped_bars]).withColumn("forecast", forecast),
            load_id,
        )


def _fit_daily_models(daily_moments: DataFrame) -> DataFrame:
    """Fit a model for each day on all preceding days.

    The unpartitioned window is safe because there is only one row per calendar day.
    """
    preceding_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    totals = (F.sum(name).over(preceding_days).alias(name) for name in _TOTAL_COLUMNS)
    models = _REGRESSION.solve(daily_moments.select("day", *totals).fillna(0.0))
    return models.select("day", "coefficients", F.col("n_examples").cast("bigint"))


def _compute_features_and_target(
    scale: float, count: int, closes: np.ndarray, memo: int
) -> tuple[dict, int]:
    def robust_weight(values: np.ndarray) -> np.ndarray:
        return 1 / (1 + (np.abs(values).max(axis=1) / scale) ** 4)

    log_prices = np.log(trailing_means(closes, 1, count + 1))
    log_means = np.log(
        np.hstack([trailing_means(closes, period, count + 1) for period in PERIODS])
    )
    trends = np.nan_to_num(log_prices - log_means, neginf=0)
    log_returns = np.diff(log_prices, axis=0)
    return {
        **dict(zip(TREND_FEATURES, trends[1:].T)),
        **dict(zip(_REGRESSION.features, trends[:-1].T)),
        _REGRESSION.target: log_returns[:, 0],
        "weight": robust_weight(np.hstack([trends[:-1], log_returns])),
        "trust": robust_weight(trends[1:]),
    }, memo
