"""Normalize, cast, validate and deduplicate raw bars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketbars.functions.bar_text import parse_date, parse_price, parse_volume
from marketbars.functions.numbers import is_finite
from marketbars.operators.columns import with_columns_no_pushdown
from marketbars.schema import (
    BAR_FIELDS,
    LOAD_ORDER,
    MAX_SYMBOL_LENGTH,
    MEASURES,
    PRICES,
    SOURCE_NAMES,
    COLUMN_ALIASES,
    TEXT_COLUMNS,
)


def normalize_columns(raw_df: DataFrame) -> DataFrame:
    """Coalesce each field's column aliases into ``symbol`` and the ``*_text`` columns.

    Each field takes its first non-null alias, or null if there is none. Columns that are not bar
    fields pass through unchanged.
    """
    input_columns = raw_df.columns

    def coalesce_aliases(field: str) -> Column:
        aliases = [name for name in COLUMN_ALIASES[field] if name in input_columns]
        return (
            F.coalesce(*aliases, F.lit(None)).cast("string").alias(TEXT_COLUMNS[field])
        )

    passthrough_columns = [name for name in input_columns if name not in SOURCE_NAMES]
    return raw_df.select(*passthrough_columns, *map(coalesce_aliases, BAR_FIELDS))


def cast_bars(text_df: DataFrame) -> DataFrame:
    """Replace the ``*_text`` columns with typed fields. An invalid value nulls only that field."""
    typed_columns = {
        "trade_date": parse_date(F.col("date_text")),
        **{price: parse_price(F.col(TEXT_COLUMNS[price])) for price in PRICES},
        "volume": parse_volume(F.col("volume_text")),
    }
    return with_columns_no_pushdown(
        text_df, typed_columns, drop=[TEXT_COLUMNS[field] for field in typed_columns]
    )


def is_complete(fields: Sequence[str] = BAR_FIELDS) -> Column:
    """Check that none of the given bar fields is null or NaN. The result is never null."""
    conditions = [f"{field} IS NOT NULL" for field in fields]
    conditions += [f"NOT isnan({field})" for field in fields if field in PRICES]
    return F.expr(" AND ".join(conditions))


def is_valid_symbol_length() -> Column:
    """Check that the symbol is within the length limit of the typed tables' name column."""
    return F.length("symbol") <= MAX_SYMBOL_LENGTH


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN bar field. Empty symbols, zeros and infinities are kept."""
    return rows.filter(is_complete())


def clean_bars(rows: DataFrame) -> DataFrame:
    """Return distinct complete bars. Conflicting bars for the same stock and date are all kept."""
    return drop_incomplete(rows).select(*BAR_FIELDS).distinct()


def count_copies(stored: DataFrame) -> DataFrame:
    """Return each distinct complete bar in the stored table with its first ID and row count."""
    return (
        drop_incomplete(stored)
        .groupBy(*BAR_FIELDS)
        .agg(F.min("bar_id").alias("first_bar_id"), F.count("*").alias("copies"))
    )


def deduplicate_daily(
    rows: DataFrame, order_by: Sequence[str], columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Deduplicate by stock and date, keeping ``columns`` of the last row sorted by ``order_by``."""
    return (
        rows.groupBy("symbol", "trade_date")
        .agg(F.max(F.struct(*order_by, *columns)).alias("last"))
        .select("symbol", "trade_date", *(f"last.{name}" for name in columns))
    )


def stock_history_window() -> WindowSpec:
    """Return a date-ordered window per stock. Requires one row per date to bound partition size."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def daily_prices(stored: DataFrame) -> DataFrame:
    """Return the last loaded finite, positive adjusted close per stock and date as ``price``."""
    price = F.col("adj_close")
    valid_df = stored.filter(
        is_complete(["symbol", "trade_date"]) & is_finite(price) & (price > 0)
    )
    return deduplicate_daily(valid_df, LOAD_ORDER, ["adj_close"]).withColumnRenamed(
        "adj_close", "price"
    )
