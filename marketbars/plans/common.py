"""Shared query inputs and their equivalent SQL fragments."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators.notifications import filter_csv
from marketbars.operators.series import Series
from marketbars.operators.uploads import get_first_uploads
from marketbars.runtime import new_folder
from marketbars.schema import (
    BAR_FIELDS,
    BAR_ORDER,
    MEASURES,
    PERIODS,
    PRICES,
    COLUMN_ALIASES,
    TEXT_COLUMNS,
)
from marketbars.sources.buckets import Buckets
from marketbars.sources.dataset import read_for_parsing, read_table

# Incremental queries treat rows loaded at or after this timestamp as the new load.
NEW_LOAD_START = datetime(2024, 12, 1, tzinfo=UTC)
NEW_LOAD_NAME = f"{NEW_LOAD_START:%Y-%m-%d}"

FIELDS_SQL = ", ".join(BAR_FIELDS)
SYMBOL_WINDOW_SQL = f"PARTITION BY symbol ORDER BY {', '.join(BAR_ORDER)}"
IS_COMPLETE_SQL = f"""coalesce(
    symbol IS NOT NULL AND trade_date IS NOT NULL AND volume IS NOT NULL
    AND {" AND ".join(f"NOT isnan({price})" for price in PRICES)}, false)"""
IS_LAST_OF_DAY_SQL = """row_number() OVER (
    PARTITION BY symbol, trade_date ORDER BY loaded_at DESC, bar_id DESC) = 1"""


def read_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed ``stock_bars`` table, including incomplete and duplicate rows."""
    return read_table(spark, data_dir, "stock_bars")


def read_stored_series(spark: SparkSession, data_dir: str) -> Series:
    """Read the complete, deduplicated bars from ``stock_bars``, ordered within each stock."""
    return Series.of(read_stored_rows(spark, data_dir))


STORED_BARS_SQL = (
    f"bars AS (SELECT DISTINCT {FIELDS_SQL} FROM stock_bars WHERE {IS_COMPLETE_SQL})"
)


def is_in_new_load() -> Column:
    """Return a predicate matching the ``stock_bars`` rows in the new load."""
    return F.col("loaded_at") >= F.lit(NEW_LOAD_START)


IS_IN_NEW_LOAD_SQL = f"loaded_at >= TIMESTAMPTZ '{NEW_LOAD_START}'"


def stage_csv_buckets(spark: SparkSession, data_dir: str) -> Buckets:
    """Stage the first upload of each CSV object as a file in a new shared directory."""
    uploads = get_first_uploads(
        filter_csv(read_for_parsing(spark, data_dir, "bucket_objects"))
    )
    buckets = Buckets.for_objects(uploads, new_folder(spark, "buckets"))
    buckets.upload(uploads)
    return buckets


FIRST_UPLOADS_SQL = """files AS (
    SELECT * FROM bucket_objects WHERE lower(object_key) LIKE '%.csv'
    QUALIFY row_number() OVER (PARTITION BY bucket, object_key ORDER BY uploaded_at, version_id) = 1
)"""


def _text_fields_sql(template: str) -> str:
    """Build the select list of text columns, coalescing each field's aliases.

    ``template`` is a SQL expression that reads the source field ``{name}``.
    """
    return ", ".join(
        f"coalesce({', '.join(template.format(name=alias) for alias in aliases)}) AS {TEXT_COLUMNS[field]}"
        for field, aliases in COLUMN_ALIASES.items()
    )


_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_TYPED_PRICES = ", ".join(
    f"CASE WHEN regexp_full_match(trim({price}_text, ' '), '{_NUMBER_PATTERN}|NaN|-?Infinity')"
    f" THEN TRY_CAST({price}_text AS DOUBLE) END AS {price}"
    for price in PRICES
)
_TYPED_FIELDS = rf"""
    TRY_CAST(regexp_extract(date_text, '^ *(\d{{4}}-\d\d-\d\d)([ T]\d.*)? *$', 1) AS DATE)
        AS trade_date,
    {_TYPED_PRICES},
    CASE WHEN regexp_full_match(trim(volume_text, ' '), '{_NUMBER_PATTERN}')
        THEN TRY_CAST(trunc(TRY_CAST(volume_text AS DECIMAL(38, 15))) AS BIGINT) END AS volume
"""

# CTEs that parse ``files`` into ``headers``, ``file_text`` and typed ``file_rows``.
FILE_ROWS_SQL = rf"""texts AS (
    SELECT version_id,
        string_split_regex(ltrim(decode(content, 'replace'), chr(65279)), '\r?\n') AS cut
    FROM files
), lines AS (
    SELECT version_id, line_no, line, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda cell: nullif(IF(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')) AS cells
    FROM (SELECT version_id, unnest(cut) AS line, generate_subscripts(cut, 1) AS line_no FROM texts)
), headers AS (
    SELECT version_id, bucket, object_key, symbol_tag, cells AS names
    FROM files JOIN lines USING (version_id) WHERE line_no = 1
), file_text AS (
    SELECT * REPLACE (IF(list_contains(names, 'StockName'), symbol, symbol_tag) AS symbol)
    FROM (
        SELECT headers.*, cells, {_text_fields_sql("cells[list_position(names, '{name}')]")}
        FROM headers JOIN lines USING (version_id) WHERE line_no > 1 AND line != '')
), file_rows AS (
    SELECT *, {_TYPED_FIELDS} FROM file_text
)"""
FILE_BARS_SQL = f"""{FILE_ROWS_SQL},
bars AS (SELECT DISTINCT {FIELDS_SQL} FROM file_rows WHERE {IS_COMPLETE_SQL})"""


def read_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages recorded from the bar topic."""
    return read_for_parsing(spark, data_dir, "bar_messages")


# CTEs that parse the topic into ``message_text``, typed ``message_rows`` and complete ``arrivals``.
MESSAGE_ROWS_SQL = f"""payloads AS (
    SELECT *, IF(try(json_type(text)) = 'OBJECT', text, NULL) AS body
    FROM (SELECT *, try(decode(payload)) AS text FROM bar_messages)
), message_text AS (
    SELECT *, body IS NOT NULL AS is_object, {_text_fields_sql("(body ->> '{name}')")} FROM payloads
), message_rows AS (
    SELECT *, {_TYPED_FIELDS} FROM message_text
), arrivals AS (
    SELECT {FIELDS_SQL}, message_id, published_at FROM message_rows WHERE {IS_COMPLETE_SQL}
)"""
MESSAGE_BARS_SQL = (
    f"{MESSAGE_ROWS_SQL}, bars AS (SELECT DISTINCT {FIELDS_SQL} FROM arrivals)"
)
# ``seen`` adds the maximum trade date among earlier arrivals for the same stock.
ARRIVALS_WITH_MAX_DATE_SQL = f"""{MESSAGE_ROWS_SQL}, seen AS (
    SELECT *, max(trade_date) OVER (PARTITION BY symbol ORDER BY published_at, message_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM arrivals
)"""


def moving_averages_sql(extra_rows: int = 0) -> str:
    """Build the select list of all moving averages. The input must have a ``bar_no`` column."""
    return ", ".join(
        f"IF(bar_no >= {period + extra_rows}, avg({measure}) OVER (PARTITION BY symbol"
        f" ORDER BY bar_no ROWS {period + extra_rows - 1} PRECEDING), NULL)"
        f" AS {measure}_sma_{period}"
        for period in PERIODS
        for measure in MEASURES
    )


def direction_sql(value: str, baseline: str) -> str:
    """Build a SQL comparison that returns ``up``, ``down``, or null if equal within tolerance."""
    return f"""CASE WHEN isnan({value} - {baseline}) THEN NULL
        WHEN isinf({value} - {baseline})
            OR abs({value} - {baseline}) > 1e-9 * greatest(abs({value}), abs({baseline}))
        THEN IF({value} > {baseline}, 'up', 'down') END"""


# CTEs on ``bars``: ``numbered`` adds row numbers, ``averaged`` adds SMAs, ``stacked`` unpivots by period.
NUMBERED_SQL = f"numbered AS (SELECT *, row_number() OVER ({SYMBOL_WINDOW_SQL}) AS bar_no FROM bars)"
AVERAGED_SQL = (
    f"{NUMBERED_SQL}, averaged AS (SELECT *, {moving_averages_sql()} FROM numbered)"
)
_PERIOD_TABLES = " UNION ALL ".join(
    f"SELECT {period} AS period, bar_no, {FIELDS_SQL},"
    f" {', '.join(f'{name}_sma_{period} AS {name}_sma' for name in MEASURES)} FROM averaged"
    for period in PERIODS
)
STACKED_SQL = f"{AVERAGED_SQL}, stacked AS ({_PERIOD_TABLES})"
SMA_TABLES_SQL = f"{STACKED_SQL} SELECT * EXCLUDE (bar_no) FROM stacked"

CALENDAR_KEYS_SQL = """year(trade_date)::INT AS year, quarter(trade_date)::INT AS quarter,
    month(trade_date)::INT AS month, strftime(trade_date, '%U')::INT AS week"""
# ``periods`` expands ``bars`` to one row per bar and calendar level, with that level's keys.
PERIODS_SQL = f"""periods AS (
    SELECT * REPLACE (
        IF(depth > 1, quarter, NULL) AS quarter,
        IF(depth > 2, month, NULL) AS month,
        IF(depth > 3, week, NULL) AS week)
    FROM (
        SELECT *, {CALENDAR_KEYS_SQL}, unnest([1, 2, 3, 4]) AS depth,
            unnest(['YEARLY', 'QUARTERLY', 'MONTHLY', 'WEEKLY']) AS level
        FROM bars)
)"""
CALENDAR_MEANS_SQL = ", ".join(
    f"avg({name}) FILTER (NOT isnan({name})) AS avg_{name}" for name in MEASURES
)
