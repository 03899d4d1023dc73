"""Queries that aggregate bars by year, quarter, month and week."""

from pyspark.sql import DataFrame, SparkSession

from marketbars.jobs.stock_report import StockReport
from marketbars.operators import calendar_reports, sketches
from marketbars.operators.calendar_reports import level_averages
from marketbars.operators.cleaning import clean_bars, drop_incomplete, deduplicate_daily
from marketbars.operators.clipping import compute_clipped_means
from marketbars.operators.messages import message_bars
from marketbars.plans.common import (
    CALENDAR_KEYS_SQL,
    CALENDAR_MEANS_SQL,
    IS_COMPLETE_SQL,
    IS_IN_NEW_LOAD_SQL,
    IS_LAST_OF_DAY_SQL,
    NEW_LOAD_NAME,
    PERIODS_SQL,
    STORED_BARS_SQL,
    is_in_new_load,
    read_stored_rows,
    read_topic_messages,
)
from marketbars.runtime import new_folder
from marketbars.schema import LOAD_ORDER
from marketbars.sources.dataset import read_table

_ALL_ROWS_BY_PERIOD = f"WITH bars AS (FROM stock_bars), {PERIODS_SQL}"


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, quarter, month and Sunday-based week of each stored row."""
    dates_df = read_stored_rows(spark, data_dir).select("bar_id", "trade_date")
    return calendar_reports.with_calendar(dates_df)


CALENDAR_PARTS_SQL = f"SELECT bar_id, trade_date, {CALENDAR_KEYS_SQL} FROM stock_bars"


def avg_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar report over all stored rows, labelled by aggregation level."""
    return calendar_reports.calendar_averages(read_stored_rows(spark, data_dir))


LABELLED_REPORT_SQL = f"""
{_ALL_ROWS_BY_PERIOD}
SELECT level, year, quarter, month, week, {CALENDAR_MEANS_SQL} FROM periods GROUP BY ALL
"""


def avg_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar report as a union of four levels, with empty strings for unused keys."""
    return calendar_reports.stacked_averages(read_stored_rows(spark, data_dir))


STACKED_REPORT_SQL = f"""
WITH dated AS (SELECT *, {CALENDAR_KEYS_SQL} FROM stock_bars)
SELECT year, '' AS quarter, '' AS month, '' AS week, {CALENDAR_MEANS_SQL} FROM dated GROUP BY ALL
UNION ALL SELECT year, quarter::TEXT, '', '', {CALENDAR_MEANS_SQL} FROM dated GROUP BY ALL
UNION ALL SELECT year, quarter::TEXT, month::TEXT, '', {CALENDAR_MEANS_SQL} FROM dated GROUP BY ALL
UNION ALL
SELECT year, quarter::TEXT, month::TEXT, week::TEXT, {CALENDAR_MEANS_SQL} FROM dated GROUP BY ALL
"""


def avg_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly means over all stored rows."""
    return level_averages(read_stored_rows(spark, data_dir), "YEARLY")


def avg_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly means over all stored rows."""
    return level_averages(read_stored_rows(spark, data_dir), "QUARTERLY")


def avg_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly means over all stored rows."""
    return level_averages(read_stored_rows(spark, data_dir), "MONTHLY")


def avg_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly means over all stored rows."""
    return level_averages(read_stored_rows(spark, data_dir), "WEEKLY")


def avg_weekly_by_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly means for each stock."""
    return level_averages(read_stored_rows(spark, data_dir), "WEEKLY", by=["symbol"])


_MEANS_PER_GROUP = f"""count(*) AS n_rows, {CALENDAR_MEANS_SQL}
FROM (SELECT *, {CALENDAR_KEYS_SQL} FROM stock_bars) GROUP BY ALL"""
YEARLY_MEANS_SQL = f"SELECT year, {_MEANS_PER_GROUP}"
QUARTERLY_MEANS_SQL = f"SELECT year, quarter, {_MEANS_PER_GROUP}"
MONTHLY_MEANS_SQL = f"SELECT year, quarter, month, {_MEANS_PER_GROUP}"
WEEKLY_MEANS_SQL = f"SELECT year, quarter, month, week, {_MEANS_PER_GROUP}"
WEEKLY_STOCK_MEANS_SQL = (
    f"SELECT symbol, year, quarter, month, week, {_MEANS_PER_GROUP}"
)


def refresh_calendar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the new load to a stored per-stock report and return the affected periods."""
    stored_df = read_stored_rows(spark, data_dir)
    report = StockReport(spark, new_folder(spark, "report"))
    report.rebuild(stored_df.filter(~is_in_new_load()))
    report.add(stored_df.filter(is_in_new_load()), NEW_LOAD_NAME)
    return report.changes(NEW_LOAD_NAME)


REFRESHED_PERIODS_SQL = f"""
{_ALL_ROWS_BY_PERIOD}
SELECT symbol, level, year, quarter, month, week,
    IF(bool_and({IS_IN_NEW_LOAD_SQL}), 'inserted', 'updated') AS action,
    count(*) AS n_rows, {CALENDAR_MEANS_SQL}
FROM periods WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
GROUP BY ALL HAVING bool_or({IS_IN_NEW_LOAD_SQL})
"""


def calendar_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stock's monthly mean price and volume month over month and year over year."""
    return calendar_reports.compute_monthly_changes(
        clean_bars(read_stored_rows(spark, data_dir))
    )


MONTHLY_CHANGES_SQL = f"""
WITH {STORED_BARS_SQL}, means AS (
    SELECT symbol, date_trunc('month', trade_date) AS start, avg(adj_close) AS price,
        avg(volume) AS volume
    FROM bars GROUP BY ALL
), bases AS (
    SELECT symbol, start, IF(price > 0 AND NOT isnan(price), price, NULL) AS price,
        IF(volume > 0, volume, NULL) AS volume
    FROM means
)
SELECT now.symbol, year(now.start)::INT AS year, month(now.start)::INT AS month,
    now.price AS avg_adj_close, now.volume AS avg_volume,
    now.price / m.price AS price_vs_last_month, now.volume / m.volume AS volume_vs_last_month,
    now.price / y.price AS price_vs_last_year, now.volume / y.volume AS volume_vs_last_year
FROM means AS now
LEFT JOIN bases AS m ON m.symbol = now.symbol AND m.start = now.start - INTERVAL 1 MONTH
LEFT JOIN bases AS y ON y.symbol = now.symbol AND y.start = now.start - INTERVAL 1 YEAR
"""


def calendar_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each day's last loaded bar into weekly, monthly, quarterly and yearly bars."""
    daily_df = deduplicate_daily(
        drop_incomplete(read_stored_rows(spark, data_dir)), LOAD_ORDER
    )
    return calendar_reports.roll_up_bars(daily_df)


CALENDAR_BARS_SQL = f"""
WITH bars AS (FROM stock_bars WHERE {IS_COMPLETE_SQL} QUALIFY {IS_LAST_OF_DAY_SQL}), {PERIODS_SQL}
SELECT symbol, level, year, quarter, month, week, arg_min(open, trade_date) AS open,
    max(high) AS high, min(low) AS low, arg_max(close, trade_date) AS close,
    arg_max(adj_close, trade_date) AS adj_close, TRY_CAST(sum(volume) AS BIGINT) AS volume,
    count(*)::INT AS n_days
FROM periods GROUP BY ALL
"""


def clipped_yearly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's yearly mean close and volume, removing outliers until none remain."""
    return compute_clipped_means(read_stored_rows(spark, data_dir))


def approx_calendar_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medians and 95th percentiles of close and volume, alongside the report's means."""
    return sketches.estimate_calendar_quantiles(read_stored_rows(spark, data_dir))


def approx_active_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stocks and stock-days for each row of the report."""
    return sketches.estimate_active_stocks(read_stored_rows(spark, data_dir))


def approx_publish_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the close-to-publish latency per month, to help choose a lateness threshold."""
    bars_df = message_bars(read_topic_messages(spark, data_dir))
    return sketches.estimate_publish_delays(
        bars_df, read_table(spark, data_dir, "trading_days")
    )
