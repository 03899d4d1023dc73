"""Batch queries that load and reconcile data between the bar topic and typed tables."""

from pyspark.sql import DataFrame, SparkSession

from marketbars.jobs.current_bars import CurrentBars
from marketbars.jobs.quarantine import route_messages
from marketbars.operators import messages
from marketbars.operators.cleaning import drop_incomplete
from marketbars.operators.delivery import (
    LATENESS_THRESHOLDS,
    compare_sources,
    count_late_bars,
)
from marketbars.plans.common import (
    FIELDS_SQL,
    IS_COMPLETE_SQL,
    MESSAGE_ROWS_SQL,
    ARRIVALS_WITH_MAX_DATE_SQL,
    STORED_BARS_SQL,
    read_stored_rows,
    read_topic_messages,
)
from marketbars.runtime import new_folder, repartition_if_small
from marketbars.schema import (
    BAR_FIELDS,
    MAX_SYMBOL_LENGTH,
    MEASURES,
    PRICES,
    COLUMN_ALIASES,
    TEXT_COLUMNS,
)
from marketbars.sources.topics import FolderTopic, as_text

_TEXTS = ", ".join(TEXT_COLUMNS.values())


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode message fields as strings, accepting any of the three field naming conventions."""
    decoded_df = messages.decode_messages(read_topic_messages(spark, data_dir))
    return decoded_df.select("message_id", "is_object", *TEXT_COLUMNS.values())


MESSAGE_TEXT_SQL = f"""
WITH {MESSAGE_ROWS_SQL} SELECT message_id, is_object, {_TEXTS} FROM message_text
"""


def cast_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast message fields to dates and numbers. Invalid values become null; no rows are dropped."""
    typed_df = messages.parse_messages(read_topic_messages(spark, data_dir))
    return typed_df.select("message_id", *BAR_FIELDS)


TYPED_MESSAGES_SQL = (
    f"WITH {MESSAGE_ROWS_SQL} SELECT message_id, {FIELDS_SQL} FROM message_rows"
)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into complete bars and quarantined messages, and return rejection reasons."""
    tables = route_messages(
        read_topic_messages(spark, data_dir), new_folder(spark, "sorted")
    )
    return tables.quarantine.read().select("message_id", "reason", "bad_fields")


_BAD_FIELDS = ", ".join(
    f"IF({f'NOT isnan({field})' if field in PRICES else f'{field} IS NOT NULL'}, NULL, '{field}')"
    for field in BAR_FIELDS
)
QUARANTINE_SQL = f"""
WITH {MESSAGE_ROWS_SQL}
SELECT message_id,
    CASE WHEN payload IS NULL THEN 'no_payload' WHEN NOT is_object THEN 'malformed_json'
        WHEN list_count([{_TEXTS}]) < {len(BAR_FIELDS)} THEN 'missing_field'
        ELSE 'bad_value' END AS reason,
    IF(is_object, concat_ws(',', {_BAD_FIELDS}), NULL) AS bad_fields
FROM message_rows WHERE NOT {IS_COMPLETE_SQL}
"""


def republish_stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish ``stock_bars`` to a topic, keyed by symbol, and read the messages back."""
    topic = FolderTopic(spark, new_folder(spark, "topic"))
    topic.publish(
        messages.encode_messages(
            repartition_if_small(read_stored_rows(spark, data_dir))
        )
    )
    return as_text(topic.read())


_PRICE_MEMBERS = ", ".join(
    f"""'{COLUMN_ALIASES[price][0]}', CASE WHEN isnan({price}) THEN 'NaN'
        ELSE replace(printf('%.8f', {price}), 'inf', 'Infinity') END"""
    for price in PRICES
)
ENCODED_BARS_SQL = f"""
SELECT symbol AS message_key, json_object('Date', trade_date::VARCHAR, 'StockName', symbol,
    {_PRICE_MEMBERS}, 'Volume', volume::VARCHAR)::VARCHAR AS payload
FROM stock_bars
"""


def merge_topic_into_stock_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's bars and corrections into a table with one bar per stock and date."""
    table = CurrentBars(spark, new_folder(spark, "current-bars"))
    table.start_from(read_stored_rows(spark, data_dir))
    table.merge(read_topic_messages(spark, data_dir), load="topic")
    return table.with_actions("topic")


MERGED_BARS_SQL = f"""
WITH {MESSAGE_ROWS_SQL}, lasts AS (
    SELECT * FROM (
        SELECT {FIELDS_SQL}, false AS is_source, loaded_at AS time, bar_id AS id
        FROM stock_bars WHERE {IS_COMPLETE_SQL}
        UNION ALL SELECT {FIELDS_SQL}, true, published_at, message_id FROM arrivals)
    WHERE length(symbol) <= {MAX_SYMBOL_LENGTH}
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date, is_source ORDER BY time DESC, id DESC) = 1
)
SELECT {FIELDS_SQL},
    CASE WHEN bool_and(is_source) OVER same_day THEN 'inserted'
        WHEN count(DISTINCT ({", ".join(MEASURES)})) OVER same_day > 1 THEN 'updated'
        ELSE 'unchanged' END AS action
FROM lasts WINDOW same_day AS (PARTITION BY symbol, trade_date)
QUALIFY is_source = bool_or(is_source) OVER same_day
"""


def reconcile_topic_with_stock_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with ``stock_bars`` per stock, counting bars missing from either side."""
    return compare_sources(
        topic=messages.message_bars(read_topic_messages(spark, data_dir)),
        stored=drop_incomplete(read_stored_rows(spark, data_dir)),
    )


TOPIC_TABLE_RECONCILIATION_SQL = f"""
WITH {MESSAGE_ROWS_SQL}, {STORED_BARS_SQL}
SELECT symbol, count(*) FILTER (in_topic AND in_table) AS n_both,
    count(*) FILTER (in_table IS NULL) AS n_topic_only,
    count(*) FILTER (in_topic IS NULL) AS n_stored_only,
    min(trade_date) FILTER (in_topic IS NULL OR in_table IS NULL) AS first_mismatch_date
FROM (SELECT *, true AS in_table FROM bars)
FULL JOIN (SELECT DISTINCT {FIELDS_SQL}, true AS in_topic FROM arrivals) USING ({FIELDS_SQL})
GROUP BY symbol
"""


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late bars the finalized averages would drop, per month and lateness threshold."""
    return count_late_bars(messages.message_bars(read_topic_messages(spark, data_dir)))


LATE_BAR_COUNTS_SQL = f"""
WITH {ARRIVALS_WITH_MAX_DATE_SQL}, bars AS (
    SELECT trade_date, min(coalesce(newest - trade_date, 0)) AS days_behind,
        unnest({list(LATENESS_THRESHOLDS)}) AS lateness_days
    FROM seen GROUP BY {FIELDS_SQL}
)
SELECT date_trunc('month', trade_date)::DATE AS month_start, lateness_days, count(*) AS n_bars,
    count(*) FILTER (days_behind >= lateness_days) AS n_dropped
FROM bars GROUP BY ALL
"""
