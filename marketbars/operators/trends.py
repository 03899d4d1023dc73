"""Trend indicators based on closing prices and moving averages: crossovers, streaks, rankings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketbars.functions.numbers import (
    exceeds,
    is_finite,
    is_positive,
    compare_to_baseline,
)
from marketbars.operators.moving_averages import closing_averages
from marketbars.operators.series import Series
from marketbars.operators.trailing import trailing_means
from marketbars.schema import PERIODS, sma_column

HORIZONS = (5, 20, 50)


def find_crossovers(series: Series, fast: int = 50, slow: int = 200) -> DataFrame:
    """Return the bars where the fast moving average of the close crosses the slow one."""
    sma_cols = (sma_column("close", period) for period in (fast, slow))
    crossovers_df = _detect_crossings(series.numbered("bar_no"), fast, slow)
    return crossovers_df.select(
        "symbol", "bar_no", "trade_date", "close", "direction", *sma_cols
    )


def returns_after_crossovers(
    series: Series, horizons: Sequence[int] = HORIZONS, fast: int = 50, slow: int = 200
) -> DataFrame:
    """Aggregate adjusted-close growth after crossovers by year, direction and horizon."""

    def add_forward_prices(rows: DataFrame, window: WindowSpec) -> DataFrame:
        prices = F.array(
            *(F.lead("adj_close", horizon).over(window) for horizon in horizons)
        )
        return rows.withColumn(
            "later", F.map_from_arrays(F.lit(list(horizons)), prices)
        )

    growth = F.col("later_price") / F.col("adj_close")
    return (
        _detect_crossings(
            series.slide(add_forward_prices, after=max(horizons)), fast, slow
        )
        .select("*", F.explode("later").alias("horizon", "later_price"))
        .filter(is_positive(F.col("adj_close")) & is_positive(F.col("later_price")))
        .groupBy(F.year("trade_date").alias("year"), "direction", "horizon")
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(is_positive(growth - 1)).alias("n_gains"),
            F.avg(growth).alias("avg_growth"),
        )
    )


def find_streaks(series: Series, period: int = 50) -> DataFrame:
    """Find streaks of consecutive bars that close above their moving average, numbered per stock.

    Only boundary rows are kept: the first bar of a streak, the first bar after it, and each
    stock's last bar. Starts and ends alternate, so the row after a start gives the streak's end.
    """

    def add_streak_flags(rows: DataFrame, window: WindowSpec) -> DataFrame:
        is_above = exceeds(F.col("close"), F.col(sma_column("close", period)))
        flagged_df = trailing_means(rows, window, [period], ["close"]).withColumn(
            "above", is_above
        )
        return flagged_df.withColumns(
            {
                "was_above": F.lag("above", default=False).over(window),
                "previous_date": F.lag("trade_date").over(window),
                "is_last": F.lead("bar_no").over(window).isNull(),
            }
        )

    def add_streak_end(rows: DataFrame, window: WindowSpec) -> DataFrame:
        streak_end = F.expr(
            "struct(IF(above, trade_date, previous_date) AS end_date,"
            " IF(above, bar_no, bar_no - 1) AS last_bar_no, above AS is_open)"
        )
        return rows.withColumn(
            "ending", F.coalesce(F.lead(streak_end).over(window), streak_end)
        )

    boundaries = series.numbered("bar_no").slide(
        add_streak_flags, before=period, after=1
    )
    boundaries = boundaries.keep(F.expr("above != was_above OR is_last")).numbered(
        "turn_no"
    )
    return (
        boundaries.slide(add_streak_end, after=1)
        .rows()
        .filter("above AND NOT was_above")
        .selectExpr(
            "symbol",
            "(turn_no + 1) DIV 2 AS streak_no",
            "trade_date AS start_date",
            "ending.end_date",
            "ending.last_bar_no - bar_no + 1 AS n_bars",
            "ending.is_open",
        )
    )


def compute_breadth(series: Series, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Compute the share of stocks whose last close is above its SMA, per day and period."""
    stack_args = ", ".join(
        f"{period}, {sma_column('close', period)}" for period in periods
    )
    n_above = F.count_if(exceeds(F.col("close"), F.col("mean")))
    return (
        closing_averages(series, periods)
        .selectExpr(
            "trade_date",
            "close",
            f"stack({len(periods)}, {stack_args}) AS (period, mean)",
        )
        .filter("mean IS NOT NULL")
        .groupBy("trade_date", "period")
        .agg(F.count("*").alias("n_stocks"), n_above.alias("n_above"))
        .withColumn("share_above", F.col("n_above") / F.col("n_stocks"))
    )


def rank_monthly_leaders(
    series: Series, period: int = 200, top_n: int = 10
) -> DataFrame:
    """Return each month's ``top_n`` stocks by the ratio of last close to its moving average."""
    sma = F.col(sma_column("close", period))
    rank_window = Window.partitionBy("year", "month").orderBy(
        F.desc("rounded"), "symbol"
    )
    return (
        closing_averages(series, [period], F.trunc("trade_date", "month"))
        .filter(is_finite(sma) & (sma > 0))
        .select(
            F.year("trade_date").alias("year"),
            F.month("trade_date").alias("month"),
            "symbol",
            "trade_date",
            (F.col("close") / sma).alias("strength"),
        )
        # Round so that floating-point noise does not decide the order of tied stocks.
        .withColumn("rounded", F.round("strength", 9))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .select("year", "month", "rank", "symbol", "trade_date", "strength")
    )


def _detect_crossings(series: Series, fast: int, slow: int) -> DataFrame:
    """Return the rows where the fast SMA crosses the slow SMA.

    The averages can be equal for any number of bars, so directions are compared only between rows
    where the direction changes to a non-null value.
    """

    def add_direction(rows: DataFrame, window: WindowSpec) -> DataFrame:
        direction = compare_to_baseline(
            F.col(sma_column("close", fast)), F.col(sma_column("close", slow))
        )
        direction_df = trailing_means(rows, window, [fast, slow], ["close"]).withColumn(
            "direction", direction
        )
        return add_previous_direction(direction_df, window)

    def add_previous_direction(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return rows.withColumn("earlier", F.lag("direction").over(window))

    directions = series.slide(add_direction, before=max(fast, slow))
    changes = directions.keep(
        F.expr("direction IS NOT NULL AND NOT direction <=> earlier")
    )
    return (
        changes.slide(add_previous_direction, before=1)
        .rows()
        .filter("direction != earlier")
    )
