"""Tests for the models, using NumPy reference fits and synthetic markets with known dynamics."""

import math
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest

from marketbars.models.anomalies import BadPrintModel, with_deviations
from marketbars.models.features import trend_features
from marketbars.models.least_squares import LeastSquares
from marketbars.models.price_models import NextCloseModel, TrendAheadModel
from marketbars.operators.series import Series
from marketbars.plans import models, streams
from marketbars.sources.dataset import MESSAGE_SCHEMA
from marketbars.sources.replay import compute_batch_boundaries, replay_messages
from marketbars.streaming.online_forecast import OnlineForecast
from tests.compare import assert_same_rows
from tests.made_up import START, bar, bar_frame, frame


def next_day_return_examples(
    stock_histories: list,
) -> list[tuple[date, np.ndarray, float]]:
    return [
        (next_day.trade_date, day.features, math.log(next_day.price / day.price))
        for history in stock_histories
        for day, next_day in zip(history, history[1:])
    ]


def test_constant_prices_give_no_unique_fit_and_single_class(spark, folder):
    bars_df = bar_frame(spark, [bar("FLAT", n, 0.3) for n in range(260)])
    features_df = trend_features(
        bars_df.selectExpr("*", "1 AS bar_id", "now() AS loaded_at")
    )
    forecaster = NextCloseModel(spark, f"{folder}/forecast")
    classifier = TrendAheadModel(spark, f"{folder}/trend")
    with pytest.raises(ValueError, match="no trained model"):
        forecaster.score(features_df)
    for model in (forecaster, classifier):
        model.train(features_df)
    assert {row.forecast for row in forecaster.score(features_df).collect()} == {None}
    assert all(
        0 < row.probability < 0.05 for row in classifier.score(features_df).collect()
    )


def test_collinear_feature_gets_zero_coefficient(spark):
    training_df = spark.range(9).selectExpr(
        "double(id) AS x", "id * 3D AS again", "1 + id * 2D AS y"
    )
    regression = LeastSquares(["x", "again"], "y")
    solution = regression.solve(training_df.agg(*regression.moments())).first()
    assert solution.coefficients == pytest.approx([1, 2, 0])
    assert not solution.is_unique


def random_walk_bars(rng: Random, symbol_ids: range, n_days: int) -> list:
    bars = []
    for symbol_id in symbol_ids:
        price = rng.uniform(50, 500)
        for day_index in range(n_days):
            price *= math.exp(rng.gauss(0, 0.02))
            bars.append(
                bar(f"S{symbol_id}", day_index, price, int(rng.lognormvariate(10, 0.5)))
            )
    return bars


def test_flags_bad_prints_but_not_splits_in_unseen_stocks(spark, folder):
    rng = Random(3)
    model = BadPrintModel(spark, folder)
    model.train(
        with_deviations(
            Series.of(bar_frame(spark, random_walk_bars(rng, range(10), 300)))
        )
    )

    holdout_bars = random_walk_bars(rng, range(10, 15), 300)
    holdout_bars[150:300] = [
        bar("S10", n, holdout_bars[n].close / 4, 20_000) for n in range(150, 300)
    ]
    injected_anomalies = {
        300: ("high", {"high": holdout_bars[300].high * 10}),
        400: ("adj_close", {"adj_close": holdout_bars[400].adj_close / 10}),
        450: ("close", {"close": holdout_bars[450].close * 10}),
        500: ("impossible_value", {"close": 0.0}),
        700: ("impossible_value", {"volume": -1}),
        800: ("impossible_range", {"low": holdout_bars[800].high + 1}),
        1499: ("volume", {"volume": 10**12}),
    }
    for index, (_, overrides) in injected_anomalies.items():
        holdout_bars[index] = holdout_bars[index]._replace(**overrides)
    scored_df = model.score(with_deviations(Series.of(bar_frame(spark, holdout_bars))))
    detected = {row[:2]: row.reason for row in scored_df.filter("is_anomaly").collect()}
    assert detected == {
        holdout_bars[index][:2]: reason
        for index, (reason, _) in injected_anomalies.items()
    }


def test_online_forecast_learns_mean_reversion_regardless_of_batching(spark, folder):
    rng, rows = Random(5), []
    closes = {f"S{symbol_id}": [100.0] for symbol_id in range(12)}
    for day_index in range(260):
        for symbol, history in closes.items():
            mean_reversion = math.log(np.mean(history[-20:]) / history[-1])
            history.append(
                history[-1] * math.exp(0.8 * mean_reversion + rng.gauss(0, 0.01))
            )
            payload = bar(symbol, day_index, history[-1]).payload()
            published_at = START + timedelta(days=day_index, seconds=len(rows))
            rows.append((len(rows), published_at, None, payload))
    messages_df = frame(spark, rows, MESSAGE_SCHEMA)
    single_batch, multi_batch = (
        OnlineForecast(spark, f"{folder}/{name}") for name in ("once", "steps")
    )
    replay_messages(messages_df, single_batch.start, cuts=[])
    replay_messages(
        messages_df,
        multi_batch.start,
        cuts=compute_batch_boundaries(messages_df, "published_at", waves=4),
    )
    assert_same_rows(multi_batch.read(), single_batch.read())

    forecasts = sorted(multi_batch.read().collect())
    post_warmup_pairs = list(zip(forecasts, forecasts[len(closes) :]))[1500:]
    model_mse = np.mean(
        [
            math.log(next_row.close / row.forecast) ** 2
            for row, next_row in post_warmup_pairs
        ]
    )
    naive_mse = np.mean(
        [
            math.log(next_row.close / row.close) ** 2
            for row, next_row in post_warmup_pairs
        ]
    )
    assert model_mse < 0.7 * naive_mse
    assert [row.n_examples for row in forecasts[:: len(closes)][:4]] == [0, 0, 12, 24]
