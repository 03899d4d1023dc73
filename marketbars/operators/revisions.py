"""Incremental recomputation of the moving averages affected by changed bars.

Bar counts per stock and month determine which months the affected windows overlap, however much
time they span. Only those months are read and recomputed.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketbars.operators.cleaning import clean_bars, drop_incomplete
from marketbars.operators.joins import join_lookup
from marketbars.operators.moving_averages import moving_averages
from marketbars.operators.series import Series
from marketbars.operators.trailing import batched_means
from marketbars.runtime import materialize, union_all
from marketbars.schema import BAR_FIELDS, PERIODS
from marketbars.sources.tables import DELETED, INSERTED, UPDATED

MONTH_KEY = ("symbol", "month")
MONTH_COUNTS_SCHEMA = "symbol STRING, month DATE, n_bars BIGINT"


def month_counts(bars: DataFrame, weight: Column | None = None) -> DataFrame:
    """Count the bars per stock and month, or sum their ``weight`` if given."""
    total = F.count("*") if weight is None else F.sum(weight)
    return _with_month(bars).groupBy(*MONTH_KEY).agg(total.alias("n_bars"))


def action_column(period: int) -> str:
    """Return the name of the column that holds a bar's change type for ``period``."""
    return f"action_{period}"


def affected_months(
    stored_counts: DataFrame, changed: DataFrame, periods: Sequence[int] = PERIODS
) -> DataFrame:
    """Return the months per stock needed to recompute the averages around the ``changed`` bars."""
    counts = union_all(
        [stored_counts, month_counts(changed).withColumn("wanted", F.lit(True))]
    )
    return _expand_months(counts, before=max(periods) - 1, after=max(periods) - 1)


def revised_averages(
    stored: DataFrame,
    months: DataFrame,
    inserts: DataFrame,
    deletes: DataFrame | None = None,
    periods: Sequence[int] = PERIODS,
) -> DataFrame:
    """Return the bars whose averages change when applying inserts and deletes to ``stored``.

    ``months`` comes from ``affected_months``. No bar may be in both ``inserts`` and ``deletes``.
    ``action_<period>`` is inserted or deleted for the changed bars themselves, updated for bars
    whose window includes or previously included a changed bar, and null otherwise.
    """
    lookback = max(periods) - 1
    existing, removed = (
        _filter_by_months(stored, months).withColumn("is_stored", F.lit(True)),
        [],
    )
    if deletes is not None:
        tombstones = (
            deletes.select(*BAR_FIELDS).distinct().withColumn("is_gone", F.lit(True))
        )
        old = Series.of(
            existing.join(tombstones, list(BAR_FIELDS), "left"), lambda df: df, months
        )
        old = old.slide(
            lambda df, window: _with_lookback_counts(df, window, "gone"),
            before=lookback,
        )
        old = materialize(old.rows())
        delete_actions = {action_column(period): F.lit(DELETED) for period in periods}
        existing, removed = old.filter("is_gone IS NULL"), [
            old.filter("is_gone").withColumns(delete_actions)
        ]

    def deduplicate(df: DataFrame) -> DataFrame:
        delete_aggs = [
            F.max(name).alias(name) for name in df.columns if name.startswith("gone_")
        ]
        return df.groupBy(*BAR_FIELDS).agg(
            (F.count("is_stored") == 0).alias("is_new"), *delete_aggs
        )

    def add_averages(df: DataFrame, window: WindowSpec) -> DataFrame:
        return batched_means(_with_lookback_counts(df, window, "new"), window, periods)

    def classify_change(period: int) -> Column:
        is_revised = _window_contains_flag("new", period) | (
            _window_contains_flag("gone", period) if removed else F.lit(False)
        )
        return F.when(F.col("is_new"), INSERTED).when(is_revised, UPDATED)

    actions = {action_column(period): classify_change(period) for period in periods}
    series = Series.of(union_all([existing, inserts]), deduplicate, weights=months)
    revised = series.slide(add_averages, before=lookback).rows().withColumns(actions)
    return union_all([revised.filter(F.coalesce(*actions).isNotNull()), *removed])


def averages_between(
    df: DataFrame, start_date: date, end_date: date, periods: Sequence[int] = PERIODS
) -> DataFrame:
    """Return the distinct, complete bars in a date range, with averages that use prior history.

    The lookback counts days instead of bars, which needs no deduplication and can only extend it.
    """
    if start_date > end_date:
        raise ValueError(f"the range {start_date} to {end_date} is empty")
    complete = drop_incomplete(df).filter(F.col("trade_date") <= end_date)
    n_days = F.expr("bit_count(bit_or(shiftleft(1L, day(trade_date)))) AS n_bars")
    months = (
        _with_month(complete)
        .groupBy(*MONTH_KEY)
        .agg(n_days, F.count("*").alias("n_rows"))
    )
    months = months.withColumn("wanted", F.col("month") >= start_date.replace(day=1))
    months = _expand_months(months, before=max(periods) - 1, after=0)
    (earliest,) = months.agg(F.min("month")).first()
    # Keep extra columns such as IDs so that a salted join can spread duplicates of the same bar.
    recent = _filter_by_months(
        complete.filter(F.col("trade_date") >= F.lit(earliest)), months
    )
    series = Series.of(
        recent, clean_bars, months.selectExpr("symbol", "n_rows AS n_bars")
    )
    averages = moving_averages(series, periods, means=batched_means).rows()
    return averages.filter(F.col("trade_date") >= start_date)


def _with_lookback_counts(df: DataFrame, window: WindowSpec, flag: str) -> DataFrame:
    """Add each bar's row number and its distance in rows from the last bar with ``is_<flag>``."""
    row_number = F.col(f"{flag}_depth")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    last_flagged = F.max(F.when(F.col(f"is_{flag}"), row_number)).over(running_window)
    numbered = df.withColumn(f"{flag}_depth", F.row_number().over(window))
    return numbered.withColumn(f"{flag}_distance", row_number - last_flagged)


def _window_contains_flag(flag: str, period: int) -> Column:
    """Return whether a bar has a full window of ``period`` rows that includes a flagged bar."""
    return (F.col(f"{flag}_depth") >= period) & (F.col(f"{flag}_distance") < period)


def _with_month(bars: DataFrame) -> DataFrame:
    return bars.withColumn("month", F.trunc("trade_date", "month"))


def _expand_months(months: DataFrame, before: int, after: int) -> DataFrame:
    """Expand the ``wanted`` months to cover ``before`` preceding and ``after`` following bars."""
    totals = months.repartition("symbol").groupBy(*MONTH_KEY)
    count_cols = [name for name in months.columns if name not in (*MONTH_KEY, "wanted")]
    sums = (F.sum(name).alias(name) for name in count_cols)
    totals = totals.agg(*sums, F.bool_or("wanted").alias("wanted"))
    asc_window = Window.partitionBy("symbol").orderBy("month")
    desc_window = Window.partitionBy("symbol").orderBy(F.desc("month"))
    end = F.col("end")
    start = F.col("end") - F.col("n_bars")
    bars_since_target = start - F.max(F.when(F.col("wanted"), end)).over(asc_window)
    bars_until_target = F.min(F.when(F.col("wanted"), start)).over(desc_window) - end
    return materialize(
        totals.withColumn("end", F.sum("n_bars").over(asc_window))
        .withColumn(
            "in_reach", (bars_since_target < after) | (bars_until_target < before)
        )
        .filter("in_reach")
        .select(*MONTH_KEY, *count_cols)
    )


def _filter_by_months(bars: DataFrame, months: DataFrame) -> DataFrame:
    """Filter each stock's bars to the given months.

    Consecutive months are merged into date ranges, so the lookup has about one row per stock.
    """
    row_number = F.row_number().over(Window.partitionBy("symbol").orderBy("month"))
    runs = months.withColumn("stretch", F.add_months("month", -row_number)).groupBy(
        "symbol", "stretch"
    )
    bounds = runs.agg(
        F.min("month").alias("_since"), F.last_day(F.max("month")).alias("_until")
    )
    joined = join_lookup(bars, bounds.drop("stretch"), ["symbol"])
    return joined.filter("trade_date BETWEEN _since AND _until").select(*bars.columns)
