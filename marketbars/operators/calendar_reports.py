"""Reports by year, quarter, month and week. A week that spans two months produces two rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.calendar import (
    CALENDAR_KEYS,
    LEVELS,
    calendar_keys,
    level_label,
)
from marketbars.functions.numbers import is_positive
from marketbars.schema import MEASURES

# Means are not additive, so partial aggregates store the underlying sums and counts.
TOTAL_COLUMNS = (
    "n_rows",
    *(f"{stat}_{name}" for name in MEASURES for stat in ("sum", "count")),
)
TOTAL_FIELDS = ", ".join(
    f"{name} {'DOUBLE' if name.startswith('sum_') else 'BIGINT'}"
    for name in TOTAL_COLUMNS
)
MEAN_COLUMNS = tuple(f"avg_{name}" for name in MEASURES)
MEAN_FIELDS = ", ".join(f"{name} DOUBLE" for name in MEAN_COLUMNS)
PERIOD_KEY = ("level", *CALENDAR_KEYS)
PERIOD_FIELDS = "level STRING, year INT, quarter INT, month INT, week INT"


def with_calendar(df: DataFrame) -> DataFrame:
    """Add the ``year``, ``quarter``, ``month`` and Sunday-based ``week`` of ``trade_date``."""
    return df.withColumns(calendar_keys(F.col("trade_date")))


def aggregate_by_level(
    df: DataFrame, aggregates: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate at all four levels, with no grand total. ``df`` must have the calendar keys."""
    grouping_sets = [[*by, *keys] for keys in LEVELS.values()]
    grouped = df.groupingSets(grouping_sets, *by, *CALENDAR_KEYS)
    report_df = grouped.agg(level_label().alias("level"), *aggregates)
    return report_df.select(*by, *PERIOD_KEY, *report_df.columns[-len(aggregates) :])


def bar_total_aggregates() -> list[Column]:
    """Return aggregates that compute ``TOTAL_COLUMNS`` from bars, skipping null and NaN values."""
    totals = ["count(*) AS n_rows"]
    for name in MEASURES:
        value = f"nanvl(CAST({name} AS DOUBLE), NULL)"
        totals += [f"sum({value}) AS sum_{name}", f"count({value}) AS count_{name}"]
    return [F.expr(total) for total in totals]


def merge_total_aggregates() -> list[Column]:
    """Return aggregates that sum partial ``TOTAL_COLUMNS``."""
    return [F.expr(f"sum({name}) AS {name}") for name in TOTAL_COLUMNS]


def with_means(totals_df: DataFrame) -> DataFrame:
    """Add the mean of each measure, computed from its sum and count."""
    means = (f"try_divide(sum_{name}, count_{name}) AS avg_{name}" for name in MEASURES)
    return totals_df.selectExpr("*", *means)


def calendar_totals(bars_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute sums and counts at all four levels. Pre-aggregating by week limits the fan-out."""
    weekly_df = (
        with_calendar(bars_df).groupBy(*by, *CALENDAR_KEYS).agg(*bar_total_aggregates())
    )
    return aggregate_by_level(weekly_df, merge_total_aggregates(), by)


def calendar_averages(bars_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the mean of each measure at all four levels, labelling each row with its ``level``."""
    return with_means(calendar_totals(bars_df, by)).select(
        *by, *PERIOD_KEY, *MEAN_COLUMNS
    )


def stacked_averages(bars_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return calendar averages without ``level``; sub-year keys are strings, empty if unused."""

    def format_key(key: str) -> Column:
        is_used = F.col("level").isin(
            [level for level, keys in LEVELS.items() if key in keys]
        )
        return F.when(is_used, F.col(key).cast("string")).otherwise("")

    formatted_keys = {key: format_key(key) for key in CALENDAR_KEYS[1:]}
    return calendar_averages(bars_df, by).withColumns(formatted_keys).drop("level")


def level_averages(bars_df: DataFrame, level: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count and the mean of each measure at one calendar level."""
    keys = (*by, *LEVELS[level])
    totals_df = with_calendar(bars_df).groupBy(*keys).agg(*bar_total_aggregates())
    return with_means(totals_df).select(*keys, "n_rows", *MEAN_COLUMNS)


def roll_up_bars(daily_df: DataFrame) -> DataFrame:
    """Roll up one bar per stock and day into one bar per stock and period at all four levels."""
    ohlcv_aggregates = [
        F.expr(aggregate)
        for aggregate in (
            "min_by(open, trade_date) AS open",
            "max(high) AS high",
            "min(low) AS low",
            "max_by(close, trade_date) AS close",
            "max_by(adj_close, trade_date) AS adj_close",
            "sum(CAST(volume AS DECIMAL(28))) AS volume",
            "CAST(sum(n_days) AS INT) AS n_days",
        )
    ]
    keyed_df = with_calendar(daily_df).withColumn("n_days", F.lit(1))
    first_day = F.min("trade_date").alias("trade_date")
    weekly_df = keyed_df.groupBy("symbol", *CALENDAR_KEYS).agg(
        *ohlcv_aggregates, first_day
    )
    rollup_df = aggregate_by_level(weekly_df, ohlcv_aggregates, by=["symbol"])
    return rollup_df.withColumn("volume", F.col("volume").try_cast("bigint"))


def compute_monthly_changes(bars_df: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year ratios of each stock's mean price and volume."""
    monthly_df = (
        with_calendar(bars_df)
        .groupBy("symbol", "year", "month")
        .agg(
            F.avg("adj_close").alias("avg_adj_close"),
            F.avg("volume").alias("avg_volume"),
        )
    )
    month_window = Window.partitionBy("symbol").orderBy(
        F.col("year") * 12 + F.col("month")
    )

    def compute_ratio(column: str, lag_months: int) -> Column:
        baseline = F.first(column).over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return F.when(is_positive(baseline), F.col(column) / baseline)

    return monthly_df.withColumns(
        {
            f"{label}_vs_last_{unit}": compute_ratio(column, lag_months)
            for unit, lag_months in (("month", 1), ("year", 12))
            for label, column in (("price", "avg_adj_close"), ("volume", "avg_volume"))
        }
    )
