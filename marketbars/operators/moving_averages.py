"""Simple moving averages per stock. Periods are counted in bars, so calendar gaps are ignored."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketbars.operators.series import Series
from marketbars.operators.trailing import trailing_means
from marketbars.schema import BAR_FIELDS, BAR_ORDER, MEASURES, PERIODS, sma_column


def moving_averages(
    series: Series,
    periods: Sequence[int] = PERIODS,
    measures: Sequence[str] = MEASURES,
    inclusive: bool = False,
    means: Callable[..., DataFrame] = trailing_means,
) -> Series:
    """Add ``<measure>_sma_<period>``, the mean of the current and ``period - 1`` preceding bars.

    With ``inclusive``, the window covers the current and ``period`` preceding bars. Bars with
    insufficient history are kept with null averages. Passing ``batched_means`` as ``means`` is
    faster when no further window operation follows.
    """

    def add_averages(df: DataFrame, window: WindowSpec) -> DataFrame:
        return means(df, window, periods, measures, inclusive)

    return series.slide(add_averages, before=max(periods, default=0))


def closing_averages(
    series: Series, periods: Sequence[int] = PERIODS, bucket: Column | None = None
) -> DataFrame:
    """Return each stock's last bar per time ``bucket`` (default: day), with its close SMAs."""
    bucket = F.col("trade_date") if bucket is None else bucket

    def add_close_averages(df: DataFrame, window: WindowSpec) -> DataFrame:
        flagged = df.withColumn(
            "_goes_on", F.lead(bucket).over(window).eqNullSafe(bucket)
        )
        return trailing_means(flagged, window, periods, ["close"])

    bars = series.slide(add_close_averages, before=max(periods), after=1).rows()
    return bars.filter("NOT _goes_on").drop("_goes_on")


def period_columns(period: int) -> list[str]:
    """Return the SQL expressions that select one period's columns from a multi-period row."""
    return [
        *BAR_FIELDS,
        *(f"{sma_column(name, period)} AS {name}_sma" for name in MEASURES),
    ]


def unpivot_periods(
    averages: DataFrame,
    periods: Sequence[int] = PERIODS,
    **extra_columns: Callable[[int], str],
) -> DataFrame:
    """Unpivot wide, multi-period rows into one row per ``period`` and bar.

    ``extra_columns`` maps each additional output column to a function that returns its source
    column for a given period.
    """

    def to_struct(period: int) -> str:
        extras = (
            f"{get_column(period)} AS {name}"
            for name, get_column in extra_columns.items()
        )
        return f"struct({', '.join([f'{period} AS period', *period_columns(period), *extras])})"

    return averages.selectExpr(f"inline(array({', '.join(map(to_struct, periods))}))")


def latest_averages(bars: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Return each stock's latest bar, averages and ``n_bars``. Expects distinct, complete bars."""
    means = {
        sma_column(name, n): _mean_of_first(name, n)
        for n in periods
        for name in MEASURES
    }
    latest = F.max(F.struct(*BAR_ORDER))
    summary = _aggregate_first_n(
        bars, map(F.desc, BAR_ORDER), max(periods), {"bar": latest, **means}
    )
    return summary.select("symbol", "bar.*", "n_bars", *means)


def warmup_report(bars: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Report the number of warm-up bars and the first available average per stock and period."""
    first_averages = F.array(
        *(
            F.struct(
                F.lit(period).alias("period"),
                F.expr(
                    f"max(IF(place = {period}, trade_date, NULL)) AS first_average_date"
                ),
                _mean_of_first("close", period).alias("first_close_sma"),
            )
            for period in periods
        )
    )
    summary = _aggregate_first_n(
        bars, map(F.asc, BAR_ORDER), max(periods), {"firsts": first_averages}
    )
    return summary.select("symbol", "n_bars", F.inline("firsts")).selectExpr(
        "symbol",
        "period",
        "least(n_bars, period - 1) AS n_warmup",
        "greatest(n_bars - period + 1, 0) AS n_averaged",
        "first_average_date",
        "first_close_sma",
    )


def _aggregate_first_n(
    bars: DataFrame, order_by, n: int, aggregates: dict[str, Column]
) -> DataFrame:
    """Aggregate each stock's first ``n`` bars by ``order_by``, with ``place`` as the row number.

    Spark also applies the row number limit before the shuffle, so each task emits at most ``n``
    bars per stock.
    """
    row_number = F.row_number().over(Window.partitionBy("symbol").orderBy(*order_by))
    top_n = bars.withColumn("place", row_number).filter(F.col("place") <= n)
    summary = top_n.groupBy("symbol").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return summary.join(
        bars.groupBy("symbol").agg(F.count("*").alias("n_bars")), "symbol"
    )


def _mean_of_first(measure: str, n: int) -> Column:
    return F.expr(f"IF(count(*) >= {n}, avg(IF(place <= {n}, {measure}, NULL)), NULL)")
