"""Column names and schemas for price bars and the tables derived from them."""

PRICES = ("open", "high", "low", "close", "adj_close")
MEASURES = (*PRICES, "volume")
BAR_FIELDS = ("symbol", "trade_date", *MEASURES)

# A stock's bars are ordered by date; the measures only break ties between bars on the same date.
BAR_ORDER = ("trade_date", *MEASURES)
LOAD_ORDER = ("loaded_at", "bar_id")
ARRIVAL_ORDER = ("published_at", "message_id")
UPLOAD_ORDER = ("uploaded_at", "version_id")
DAY_KEY = ("symbol", "trade_date")
FILE_KEY = ("bucket", "object_key")
FILE_FIELDS = "bucket STRING, object_key STRING"

PERIODS = (20, 50, 200)
MAX_SYMBOL_LENGTH = 20

# Each field's aliases in CSV headers, JSON keys and database columns, in order of precedence.
COLUMN_ALIASES = {
    "symbol": ("StockName",),
    "trade_date": ("Date",),
    "open": ("Open", "Open_rate"),
    "high": ("High", "High_rate"),
    "low": ("Low", "Low_rate"),
    "close": ("Close", "Close_rate"),
    "adj_close": ("AdjClose", "Adj Close", "AdjClose_rate"),
    "volume": ("Volume",),
}
SOURCE_NAMES = tuple(alias for aliases in COLUMN_ALIASES.values() for alias in aliases)

# The column that holds each field's raw string value before parsing.
TEXT_COLUMNS = {
    "symbol": "symbol",
    "trade_date": "date_text",
    **{measure: f"{measure}_text" for measure in MEASURES},
}

BAR_SCHEMA = (
    "symbol STRING, trade_date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "adj_close DOUBLE, volume BIGINT"
)


def sma_column(measure: str, period: int) -> str:
    """Return the wide-format SMA column name for a measure and period."""
    return f"{measure}_sma_{period}"


# Columns and schemas for the single-period SMA table and the wide table with all periods.
SMA_COLUMNS = tuple(f"{measure}_sma" for measure in MEASURES)
SMA_SCHEMA = ", ".join([BAR_SCHEMA, *(f"{name} DOUBLE" for name in SMA_COLUMNS)])
WIDE_SMA_COLUMNS = tuple(
    sma_column(measure, period) for period in PERIODS for measure in MEASURES
)
WIDE_SMA_FIELDS = ", ".join(f"{name} DOUBLE" for name in WIDE_SMA_COLUMNS)
