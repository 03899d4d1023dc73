"""Queries that derive signals from moving averages and find co-moving stocks."""

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import comovement, indicators, trends
from marketbars.plans.common import (
    AVERAGED_SQL,
    NUMBERED_SQL,
    STACKED_SQL,
    STORED_BARS_SQL,
    direction_sql,
    read_stored_rows,
    read_stored_series,
)

CROSSINGS_SQL = f"""{STORED_BARS_SQL}, {AVERAGED_SQL}, crossings AS (
    SELECT * FROM (SELECT *, {direction_sql("close_sma_50", "close_sma_200")} AS direction FROM averaged)
    WHERE direction IS NOT NULL
    QUALIFY direction != lag(direction) OVER (PARTITION BY symbol ORDER BY bar_no)
)"""


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars where the 50-day SMA of a stock's close crosses the 200-day SMA."""
    return trends.find_crossovers(read_stored_series(spark, data_dir))


CROSSOVERS_SQL = f"""
WITH {CROSSINGS_SQL}
SELECT symbol, bar_no, trade_date, close, direction, close_sma_50, close_sma_200 FROM crossings
"""


def crossover_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the 5-, 20- and 50-day forward returns after crossovers."""
    return trends.returns_after_crossovers(read_stored_series(spark, data_dir))


FORWARD_RETURNS_SQL = f"""
WITH {CROSSINGS_SQL},
events AS (SELECT *, unnest({list(trends.HORIZONS)}) AS horizon FROM crossings)
SELECT year(e.trade_date)::INT AS year, direction, horizon, count(*) AS n_events,
    count(*) FILTER (later.adj_close > e.adj_close) AS n_gains,
    avg(later.adj_close / e.adj_close) AS avg_growth
FROM events AS e JOIN numbered AS later
    ON later.symbol = e.symbol AND later.bar_no = e.bar_no + horizon
WHERE e.adj_close > 0 AND later.adj_close > 0 GROUP BY ALL
"""


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily fraction of stocks that close above each of their SMAs."""
    return trends.compute_breadth(read_stored_series(spark, data_dir))


BREADTH_SQL = f"""
WITH {STORED_BARS_SQL}, {STACKED_SQL}, closing AS (
    SELECT * FROM stacked QUALIFY bar_no = max(bar_no) OVER (PARTITION BY symbol, trade_date)
)
SELECT trade_date, period, count(*) AS n_stocks,
    count(*) FILTER ({direction_sql("close", "close_sma")} = 'up') AS n_above,
    n_above / n_stocks AS share_above
FROM closing WHERE close_sma IS NOT NULL GROUP BY trade_date, period
"""


def top_trending_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten stocks by the ratio of month-end close to 200-day SMA."""
    return trends.rank_monthly_leaders(read_stored_series(spark, data_dir))


MONTHLY_LEADERS_SQL = f"""
WITH {STORED_BARS_SQL}, {AVERAGED_SQL}, month_ends AS (
    SELECT *, year(trade_date)::INT AS year, month(trade_date)::INT AS month,
        close / close_sma_200 AS strength
    FROM averaged QUALIFY bar_no = max(bar_no) OVER (PARTITION BY symbol, year, month)
)
SELECT year, month,
    row_number() OVER (PARTITION BY year, month ORDER BY round(strength, 9) DESC, symbol)::INT
        AS rank,
    symbol, trade_date, strength
FROM month_ends WHERE isfinite(close_sma_200) AND close_sma_200 > 0 QUALIFY rank <= 10
"""


def trend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each streak of consecutive bars in which a stock closes above its 50-day SMA."""
    return trends.find_streaks(read_stored_series(spark, data_dir))


STREAKS_SQL = f"""
WITH {STORED_BARS_SQL}, {AVERAGED_SQL}, above AS (
    SELECT *, bar_no - row_number() OVER (PARTITION BY symbol ORDER BY bar_no) AS run
    FROM (SELECT *, bar_no = max(bar_no) OVER (PARTITION BY symbol) AS is_last FROM averaged)
    WHERE {direction_sql("close", "close_sma_50")} = 'up'
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY run) AS streak_no,
    min(trade_date) AS start_date, max(trade_date) AS end_date, count(*) AS n_bars,
    bool_or(is_last) AS is_open
FROM above GROUP BY symbol, run
"""


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars whose volume exceeds three times the average of the previous 20 bars."""
    return indicators.find_volume_spikes(read_stored_series(spark, data_dir))


VOLUME_SPIKES_SQL = f"""
WITH {STORED_BARS_SQL}, {NUMBERED_SQL}, summed AS (
    SELECT *, sum(volume) OVER (
        PARTITION BY symbol ORDER BY bar_no ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS total
    FROM numbered
)
SELECT symbol, bar_no, trade_date, volume, total / 20 AS prior_volume_sma,
    volume / prior_volume_sma AS spike_ratio
FROM summed WHERE bar_no > 20 AND total > 0 AND 20 * volume::HUGEINT > 3 * total
"""


def sma_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands: two standard deviations around the 20-day SMA of the close."""
    return indicators.volatility_bands(read_stored_series(spark, data_dir))


BANDS_SQL = f"""
WITH {STORED_BARS_SQL}, {AVERAGED_SQL}
SELECT symbol, bar_no, trade_date, close, close_sma_20,
    close_sma_20 + 2 * stddev_pop(close) OVER recent AS upper_band,
    close_sma_20 - 2 * stddev_pop(close) OVER recent AS lower_band
FROM averaged WINDOW recent AS (PARTITION BY symbol ORDER BY bar_no ROWS 19 PRECEDING)
"""


def comoving_stock_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each year's co-moving stocks, linked directly or transitively."""
    return comovement.find_comovement_groups(
        comovement.build_return_vectors(read_stored_rows(spark, data_dir))
    )


def approx_comoving_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock pairs with near-identical daily returns in a year; a few pairs may be missed."""
    return comovement.find_similar_stock_pairs(
        comovement.build_return_vectors(read_stored_rows(spark, data_dir))
    )
