"""Per-stock regressions that forecast next-day volume from today's volume and its 20-day SMA."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.models.least_squares import LeastSquares, prediction
from marketbars.operators.cleaning import (
    stock_history_window,
    is_complete,
    deduplicate_daily,
)
from marketbars.operators.trailing import trailing_means
from marketbars.schema import LOAD_ORDER, sma_column
from marketbars.sources.tables import ParquetTable

MIN_EXAMPLES = 50
PERIOD = 20

_REGRESSION = LeastSquares(("today", "recent"), "tomorrow")
_SCHEMA = (
    "symbol STRING, n_examples BIGINT, last_date DATE, rmse DOUBLE, forecast_volume DOUBLE, "
    "base_volume BIGINT, coefficients ARRAY<DOUBLE>"
)


class VolumeModels:
    """Per-stock coefficients, RMSE and latest forecast, stored in the table at ``path``.

    Volumes are normalized by the stock's ``base_volume`` and then log-transformed. This keeps the
    values near zero and avoids precision loss when they are squared.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = ParquetTable(spark, path, _SCHEMA)

    def train(self, stored: DataFrame) -> None:
        """Fit a model for each stock that has enough days with positive volume."""
        stats_df = (
            _build_training_examples(stored)
            .groupBy("symbol", "base_volume")
            .agg(
                F.count(_REGRESSION.target).alias("n_examples"),
                F.max("trade_date").alias("last_date"),
                *(
                    F.max_by(name, "trade_date").alias(name)
                    for name in _REGRESSION.features
                ),
                *_REGRESSION.moments(),
            )
            .filter(F.col("n_examples") >= MIN_EXAMPLES)
        )
        result_columns = {
            "rmse": _REGRESSION.root_mean_squared_error(),
            "forecast_volume": F.col("base_volume")
            * F.exp(prediction(_REGRESSION.features)),
        }
        self.table.replace(
            _REGRESSION.solve_if_unique(stats_df).withColumns(result_columns)
        )

    def forecasts(self) -> DataFrame:
        """Return each stock's RMSE and forecast; both are null if there is no unique solution."""
        return self.table.read().drop("base_volume", "coefficients")


def _build_training_examples(stored: DataFrame) -> DataFrame:
    valid_df = stored.filter(
        is_complete(["symbol", "trade_date"]) & (F.col("volume") > 0)
    )
    daily_df = deduplicate_daily(valid_df, LOAD_ORDER, ["volume"])
    sma_name = sma_column("volume", PERIOD)
    cumulative_window = stock_history_window().rowsBetween(Window.unboundedPreceding, 0)
    return (
        trailing_means(daily_df, stock_history_window(), [PERIOD], ["volume"])
        .dropna(subset=sma_name)
        .withColumns(
            {
                "base_volume": F.first("volume").over(cumulative_window),
                "next_volume": F.lead("volume").over(stock_history_window()),
            }
        )
        .selectExpr(
            "symbol",
            "trade_date",
            "base_volume",
            "ln(volume / base_volume) AS today",
            f"ln({sma_name} / base_volume) AS recent",
            "ln(next_volume / base_volume) AS tomorrow",
        )
    )
