"""Features for the price models: each daily price relative to its moving averages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.cleaning import daily_prices, stock_history_window
from marketbars.operators.trailing import trailing_means
from marketbars.schema import PERIODS, sma_column

TREND_FEATURES = tuple(f"trend_{period}" for period in PERIODS)


def trend_features(stored: DataFrame) -> DataFrame:
    """Compute ``trend_<n>``, the log of price over its SMA, from a stock's 200th daily price on."""
    averaged = trailing_means(
        daily_prices(stored), stock_history_window(), PERIODS, ["price"]
    )
    trends = (f"ln(price / {sma_column('price', n)}) AS trend_{n}" for n in PERIODS)
    return averaged.dropna(subset=sma_column("price", max(PERIODS))).selectExpr(
        "*", *trends
    )


def with_next_return(prices_df: DataFrame) -> DataFrame:
    """Add the stock's ``next_date`` and the forward log return to that date, ``next_move``."""
    next_price = F.lead("price").over(stock_history_window())
    return prices_df.withColumns(
        {
            "next_date": F.lead("trade_date").over(stock_history_window()),
            "next_move": F.log(next_price / F.col("price")),
        }
    )


def all_finite_sql(columns: Sequence[str]) -> str:
    """Build a SQL predicate that checks that all the given columns are finite."""
    return " AND ".join(f"abs({name}) < double('inf')" for name in columns)
