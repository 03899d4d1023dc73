"""Rolling-window indicators: Bollinger Bands, volume-weighted moving averages and volume spikes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketbars.operators.series import Series
from marketbars.operators.trailing import trailing_sums
from marketbars.schema import PERIODS, sma_column


def volatility_bands(
    series: Series, period: int = 20, n_stddevs: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands: the ``period``-bar close SMA +/- ``n_stddevs`` standard deviations."""

    def add_rolling_stats(df: DataFrame, window: WindowSpec) -> DataFrame:
        frame = window.rowsBetween(1 - period, 0)
        mean = F.when(F.col("bar_no") >= period, F.avg("close").over(frame))
        return df.withColumns(
            {"mean": mean, "deviation": F.stddev_pop("close").over(frame)}
        )

    band_offset = n_stddevs * F.col("deviation")
    return (
        series.numbered("bar_no")
        .slide(add_rolling_stats, before=period)
        .rows()
        .select(
            "symbol",
            "bar_no",
            "trade_date",
            "close",
            F.col("mean").alias(sma_column("close", period)),
            (F.col("mean") + band_offset).alias("upper_band"),
            (F.col("mean") - band_offset).alias("lower_band"),
        )
    )


def volume_weighted_averages(
    series: Series, periods: Sequence[int] = PERIODS
) -> DataFrame:
    """Compute close VWMAs. Bars with negative volume get zero weight but stay in the window."""
    weight = F.greatest("volume", F.lit(0)).cast("double")
    values = {"weight": weight, "turnover": F.col("close") * weight}
    rolling_sums = series.numbered("bar_no").slide(
        lambda df, window: trailing_sums(df, window, values, periods),
        before=max(periods),
    )
    vwma_columns = (
        f"try_divide(turnover_sum_{n}, weight_sum_{n}) AS close_vwma_{n}"
        for n in periods
    )
    return rolling_sums.rows().selectExpr(
        "symbol", "bar_no", "trade_date", *vwma_columns
    )


def find_volume_spikes(series: Series, period: int = 20, factor: int = 3) -> DataFrame:
    """Return bars whose volume exceeds ``factor`` times the mean of the preceding ``period`` bars.

    The comparison uses exact integer arithmetic, so rounding cannot flag a volume that equals the
    threshold.
    """
    volume = F.col("volume").cast("decimal(20)")

    def add_prior_sum(df: DataFrame, window: WindowSpec) -> DataFrame:
        running_sum = F.sum(volume).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        prefix_sums_df = df.withColumn("earlier", running_sum - volume)
        return prefix_sums_df.withColumn(
            "prior", F.col("earlier") - F.lag("earlier", period).over(window)
        )

    prior_sum = F.col("prior")
    prior_mean = prior_sum.cast("double") / period
    return (
        series.numbered("bar_no")
        .slide(add_prior_sum, before=period)
        .rows()
        .filter((prior_sum > 0) & (volume * period > prior_sum * factor))
        .select(
            "symbol",
            "bar_no",
            "trade_date",
            "volume",
            prior_mean.alias("prior_volume_sma"),
            (F.col("volume") / prior_mean).alias("spike_ratio"),
        )
    )
