"""Detection of daily price events that distort moving averages: stock splits and stale prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.numbers import is_finite
from marketbars.operators.cleaning import (
    stock_history_window,
    drop_incomplete,
    deduplicate_daily,
)
from marketbars.schema import LOAD_ORDER, PRICES


def detect_stock_splits(bars: DataFrame, min_ratio: float = 1.2) -> DataFrame:
    """Find the days on which ``close / adj_close`` changes by a factor of at least ``min_ratio``.

    ``ratio`` is 2 for a two-for-one split and 0.1 for a one-for-ten. The adjustment factor is first
    smoothed with a centred three-day median, which preserves a step change but removes a single
    outlier. A stock's first and last days lack a neighbour, so a change next to them may still be
    an outlier and is reported with ``is_confirmed`` false.
    """
    close_cols = ("close", "adj_close")
    valid = drop_incomplete(bars).filter(
        (F.least(*close_cols) > 0) & is_finite(F.greatest(*close_cols))
    )
    factor = F.col("close") / F.col("adj_close")
    factors = F.array(
        F.lag(factor).over(stock_history_window()),
        factor,
        F.lead(factor).over(stock_history_window()),
    )
    sorted_factors = F.col("ordered")
    return (
        deduplicate_daily(valid, LOAD_ORDER, close_cols)
        .withColumn("ordered", F.sort_array(factors))
        .withColumn("is_inner", sorted_factors[0].isNotNull())
        .withColumn(
            "factor", F.when(F.col("is_inner"), sorted_factors[1]).otherwise(factor)
        )
        .withColumn(
            "is_confirmed",
            F.col("is_inner") & F.lag("is_inner").over(stock_history_window()),
        )
        .withColumn(
            "ratio",
            F.try_divide(F.lag("factor").over(stock_history_window()), "factor"),
        )
        .filter((F.col("ratio") >= min_ratio) | (F.col("ratio") <= 1 / min_ratio))
        .select("symbol", "trade_date", "close", "ratio", "is_confirmed")
    )


def find_stale_price_runs(bars: DataFrame, min_days: int = 5) -> DataFrame:
    """Find each stock's runs of at least ``min_days`` daily bars with all prices unchanged."""
    prices = F.struct(*PRICES)
    has_changed = ~F.lag(prices).over(stock_history_window()).eqNullSafe(prices)
    return (
        deduplicate_daily(drop_incomplete(bars), LOAD_ORDER, PRICES)
        .withColumn("has_moved", has_changed)
        .withColumn("run", F.count_if("has_moved").over(stock_history_window()))
        .groupBy("symbol", "run")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            F.count("*").alias("n_days"),
            F.min("close").alias("close"),
        )
        .filter(F.col("n_days") >= min_days)
        .drop("run")
    )
