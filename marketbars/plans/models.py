"""Queries that train a model on moving averages, save it, and score with the saved model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.models.anomalies import BadPrintModel, with_deviations
from marketbars.models.backtest import backtest_crossover_strategy
from marketbars.models.features import trend_features
from marketbars.models.price_models import (
    NextCloseModel,
    TrendAheadModel,
    compare_versions,
)
from marketbars.models.trend_types import TrendTypes, month_ends
from marketbars.models.volume_models import VolumeModels
from marketbars.operators.cleaning import count_copies
from marketbars.operators.series import Series
from marketbars.plans.common import read_stored_rows
from marketbars.runtime import materialize, new_folder

# Train/test cutoff: the price models train on earlier dates and score from this date onward.
SCORING_START = date(2024, 7, 1)


def forecast_next_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model on all stocks and forecast each stock's next adjusted close."""
    return _train_and_score(
        NextCloseModel(spark, new_folder(spark, "model")), spark, data_dir
    )


def classify_trend_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a stock will be above its 50-day SMA in ten days."""
    return _train_and_score(
        TrendAheadModel(spark, new_folder(spark, "model")), spark, data_dir
    )


def _train_and_score(
    model: NextCloseModel | TrendAheadModel, spark: SparkSession, data_dir: str
) -> DataFrame:
    features_df = materialize(trend_features(read_stored_rows(spark, data_dir)))
    model.train(features_df, before=SCORING_START)
    return model.score(features_df.filter(F.col("trade_date") >= SCORING_START))


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three forecast model versions using quarterly walk-forward validation."""
    return compare_versions(trend_features(read_stored_rows(spark, data_dir)))


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 50/200-day crossover strategy against buy-and-hold for each stock."""
    return backtest_crossover_strategy(
        trend_features(read_stored_rows(spark, data_dir))
    )


def per_stock_volume_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one model per stock, and return the next-day volume forecasts."""
    models = VolumeModels(spark, new_folder(spark, "models"))
    models.train(read_stored_rows(spark, data_dir))
    return models.forecasts()


def cluster_stock_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each stock's month-end position relative to its SMAs into five trend types."""
    features_df = materialize(
        month_ends(trend_features(read_stored_rows(spark, data_dir)))
    )
    model = TrendTypes(spark, new_folder(spark, "model"))
    model.train(features_df)
    return model.score(features_df)


def detect_anomalous_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an anomaly model on deviations from neighbouring bars, and score each clean bar."""
    bars_df = materialize(
        with_deviations(Series.of(read_stored_rows(spark, data_dir), count_copies))
    )
    model = BadPrintModel(spark, new_folder(spark, "model"))
    model.train(bars_df)
    return model.score(bars_df)
