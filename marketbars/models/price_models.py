"""Forecasting models trained on trend features pooled across all stocks.

Training writes each model to its own table and scoring reads it back, so a model can be
replaced without changing the data jobs.
"""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.functions.numbers import exceeds
from marketbars.models.features import TREND_FEATURES, all_finite_sql, with_next_return
from marketbars.models.least_squares import LeastSquares, prediction
from marketbars.operators.cleaning import stock_history_window
from marketbars.runtime import materialize, union_all
from marketbars.schema import sma_column
from marketbars.sources.tables import ParquetTable

MIN_TRAINING_EXAMPLES = 100
TREND_HORIZON = 10
TREND_PERIOD = 50
# Clip log-odds to this bound so probabilities do not round to exactly 0 or 1 in floating point.
_MAX_LOG_ODDS = 30.0


class _LinearModel:
    """Linear model on the trend features, with coefficients stored in the table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = ParquetTable(
            spark, path, "coefficients ARRAY<DOUBLE>, trained_before DATE"
        )

    def _save(self, model: DataFrame, before: date) -> None:
        self.table.replace(model.withColumn("trained_before", F.lit(before)))

    def _with_prediction(self, features_df: DataFrame) -> DataFrame:
        model = self.table.read().first()
        if model is None:
            raise ValueError(f"there is no trained model at {self.table.path}")
        df = features_df.withColumn(
            "coefficients", F.lit(model.coefficients).cast("array<double>")
        )
        return df.withColumn("prediction", prediction(TREND_FEATURES))


class NextCloseModel(_LinearModel):
    """Forecast the next daily price by least squares on the log return."""

    def train(self, features_df: DataFrame, before: date = date.max) -> None:
        """Fit on ``trend_features`` rows whose next price is dated earlier than ``before``."""
        examples = with_next_return(features_df).filter(F.col("next_date") < before)
        regression = LeastSquares(TREND_FEATURES, "next_move")
        self._save(
            regression.solve_if_unique(examples.agg(*regression.moments())), before
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return each day's ``adj_close`` and next-day ``forecast`` (null without a unique fit)."""
        return self._with_prediction(features_df).selectExpr(
            "symbol",
            "trade_date",
            "price AS adj_close",
            "price * exp(prediction) AS forecast",
        )


class TrendAheadModel(_LinearModel):
    """Estimate the probability that the price is above its 50-day SMA ten trading days ahead."""

    def train(self, features_df: DataFrame, before: date = date.max) -> None:
        """Fit a logistic regression on ``trend_features`` rows whose label predates ``before``."""
        labelled = _with_labels(features_df).filter(F.col("label_date") < before)
        features = array_to_vector(F.array(*TREND_FEATURES)).alias("features")
        examples = labelled.filter(all_finite_sql(TREND_FEATURES)).select(
            features, "label"
        )
        n_true, n_false = examples.selectExpr(
            "count_if(label)", "count_if(NOT label)"
        ).first()
        if n_true and n_false:
            train_df = examples.withColumn("label", F.col("label").cast("double"))
            model = LogisticRegression(tol=1e-5).fit(train_df)
            coefficients = [model.intercept, *map(float, model.coefficients)]
        else:
            smoothed_odds = (n_true + 1) / (n_false + 1)
            coefficients = [math.log(smoothed_odds)] + [0.0] * len(TREND_FEATURES)
        self._save(
            features_df.sparkSession.sql("SELECT ? AS coefficients", [coefficients]),
            before,
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return each day's ``probability``, with the actual outcome as ``label`` where known."""
        log_odds = f"greatest(-{_MAX_LOG_ODDS}, least({_MAX_LOG_ODDS}, prediction))"
        return self._with_prediction(_with_labels(features_df)).selectExpr(
            "symbol",
            "trade_date",
            "label",
            f"1 / (1 + exp(-{log_odds})) AS probability",
        )


def compare_versions(features_df: DataFrame) -> DataFrame:
    """Compute each model version's quarterly test RMSE using walk-forward validation.

    Version n uses the first n trend features and is trained on all preceding quarters. The
    examples are scanned once: all fits and errors are derived from the per-quarter moments.
    """
    full_model = LeastSquares(TREND_FEATURES, "next_move")
    quarterly_moments = materialize(
        with_next_return(features_df)
        .filter("next_date IS NOT NULL")
        .groupBy(
            F.year("next_date").alias("year"), F.quarter("next_date").alias("quarter")
        )
        .agg(*full_model.moments())
    )
    train_window = Window.partitionBy("version").orderBy("year", "quarter")
    train_window = train_window.rowsBetween(Window.unboundedPreceding, -1)
    versions = list(range(1, len(TREND_FEATURES) + 1))
    folds = quarterly_moments.withColumn("version", F.explode(F.lit(versions))).select(
        "year",
        "quarter",
        "version",
        F.struct(*full_model.moment_columns).alias("test"),
        *(
            F.sum(name).over(train_window).alias(name)
            for name in full_model.moment_columns
        ),
    )
    count = F.col(full_model.count_column).cast("bigint")

    def evaluate_version(version: int) -> DataFrame:
        regression = LeastSquares(TREND_FEATURES[:version], "next_move")
        trainable = folds.filter(
            (F.col("version") == version) & (count >= MIN_TRAINING_EXAMPLES)
        )
        return (
            regression.solve_if_unique(trainable)
            .select(
                "year",
                "quarter",
                "version",
                count.alias("n_train"),
                "coefficients",
                "test.*",
            )
            .withColumns(
                {"n_test": count, "rmse": regression.root_mean_squared_error()}
            )
            .drop("coefficients", *full_model.moment_columns)
        )

    return union_all(map(evaluate_version, versions))


def _with_labels(features_df: DataFrame) -> DataFrame:
    is_above_sma = exceeds(F.col("price"), F.col(sma_column("price", TREND_PERIOD)))
    return features_df.withColumns(
        {
            "label": F.lead(is_above_sma, TREND_HORIZON).over(stock_history_window()),
            "label_date": F.lead("trade_date", TREND_HORIZON).over(
                stock_history_window()
            ),
        }
    )
