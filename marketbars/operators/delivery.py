"""Delivery quality metrics: source reconciliation and late-arriving bars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.joins import join_lookup
from marketbars.runtime import materialize, union_all
from marketbars.schema import ARRIVAL_ORDER, BAR_FIELDS, DAY_KEY

LATENESS_THRESHOLDS = (1, 2, 3, 5, 10, 30)


def compare_sources(**sources: DataFrame) -> DataFrame:
    """Reconcile two named sources, counting each stock's distinct bars in both or in only one."""
    left, right = sources
    tagged_dfs = (
        df.selectExpr(*BAR_FIELDS, f"true AS {name}") for name, df in sources.items()
    )
    return (
        union_all(tagged_dfs)
        .groupBy(*BAR_FIELDS)
        .agg(*((F.count(name) > 0).alias(name) for name in sources))
        .groupBy("symbol")
        .agg(
            F.expr(f"count_if({left} AND {right}) AS n_both"),
            F.expr(f"count_if(NOT {right}) AS n_{left}_only"),
            F.expr(f"count_if(NOT {left}) AS n_{right}_only"),
            F.expr(
                f"min(IF({left} != {right}, trade_date, NULL)) AS first_mismatch_date"
            ),
        )
    )


def deadline(first_arrival: str, lateness_days: int) -> Column:
    """Return the earliest arrival among the stock's bars dated at least ``lateness_days`` later.

    Requires one row per stock and date.
    """
    descending_window = Window.partitionBy("symbol").orderBy(
        F.desc(F.unix_date("trade_date"))
    )
    later_dates_window = descending_window.rangeBetween(
        Window.unboundedPreceding, -lateness_days
    )
    return F.min(first_arrival).over(later_dates_window)


def count_late_bars(
    bars_df: DataFrame, thresholds: Sequence[int] = LATENESS_THRESHOLDS
) -> DataFrame:
    """Count distinct bars that miss their stock's deadline, per month and lateness threshold."""
    arrival = F.min(F.struct(*ARRIVAL_ORDER)).alias("arrival")
    first_arrivals_df = materialize(
        bars_df.groupBy(*BAR_FIELDS).agg(arrival).select(*DAY_KEY, "arrival")
    )
    daily_df = first_arrivals_df.groupBy(*DAY_KEY).agg(F.min("arrival").alias("first"))
    deadlines = F.array(
        *(deadline("first", lateness) for lateness in thresholds)
    ).alias("deadlines")
    deadline_by_lateness = F.map_from_arrays(F.lit(list(thresholds)), "deadlines")
    return (
        join_lookup(first_arrivals_df, daily_df.select(*DAY_KEY, deadlines), DAY_KEY)
        .select("*", F.explode(deadline_by_lateness).alias("lateness_days", "deadline"))
        .groupBy(F.trunc("trade_date", "month").alias("month_start"), "lateness_days")
        .agg(
            F.count("*").alias("n_bars"),
            F.expr("count_if(arrival > deadline) AS n_dropped"),
        )
    )
