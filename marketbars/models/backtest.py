"""Backtest of a moving average crossover strategy, used as a baseline for models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.numbers import exceeds
from marketbars.models.features import with_next_return
from marketbars.operators.cleaning import stock_history_window
from marketbars.schema import sma_column


def backtest_crossover_strategy(
    features_df: DataFrame, fast: int = 50, slow: int = 200
) -> DataFrame:
    """Backtest holding each stock only after days when its fast SMA is above its slow SMA.

    Expects the output of ``trend_features``. Growth values are multiplicative factors and exclude
    trading costs. ``max_drawdown`` is the strategy's largest fractional loss from a prior peak.
    """
    is_held = exceeds(*(F.col(sma_column("price", period)) for period in (fast, slow)))
    return (
        with_next_return(features_df)
        .filter("next_date IS NOT NULL")
        .withColumns(
            {
                "is_held": is_held,
                "gain": F.when(is_held, F.col("next_move")).otherwise(0),
            }
        )
        .withColumns(
            {
                "was_held": F.lag("is_held", default=False).over(
                    stock_history_window()
                ),
                "wealth": F.sum("gain").over(stock_history_window()),
            }
        )
        .withColumn(
            "peak", F.greatest(F.max("wealth").over(stock_history_window()), F.lit(0.0))
        )
        .groupBy("symbol")
        .agg(
            F.expr("count(*) AS n_days"),
            F.expr("count_if(is_held) AS n_days_held"),
            F.expr("count_if(is_held AND NOT was_held) AS n_purchases"),
            F.expr("exp(sum(gain)) AS strategy_growth"),
            F.expr("exp(sum(next_move)) AS holding_growth"),
            F.expr("1 - exp(min(wealth - peak)) AS max_drawdown"),
        )
    )
