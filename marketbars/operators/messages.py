"""Encoding, decoding and validation of bars as JSON topic messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.bar_text import format_price
from marketbars.functions.json_text import (
    parse_object,
    quote_numbers,
    to_json_with_nulls,
)
from marketbars.operators.cleaning import (
    cast_bars,
    drop_incomplete,
    is_complete,
    normalize_columns,
)
from marketbars.operators.columns import with_columns_no_pushdown
from marketbars.schema import (
    ARRIVAL_ORDER,
    BAR_FIELDS,
    PRICES,
    SOURCE_NAMES,
    COLUMN_ALIASES,
    TEXT_COLUMNS,
)

# Producers quote their numbers, so every field is read as a string and cast afterwards.
PAYLOAD_FIELDS = ", ".join(f"`{name}` STRING" for name in SOURCE_NAMES)


def encode_messages(bars: DataFrame) -> DataFrame:
    """Encode each typed row as a message keyed by symbol, with a JSON payload of string fields."""
    payload = F.struct(
        F.col("trade_date").cast("string").alias("Date"),
        F.col("symbol").alias("StockName"),
        *(
            format_price(F.col(price)).alias(COLUMN_ALIASES[price][0])
            for price in PRICES
        ),
        F.col("volume").cast("string").alias("Volume"),
    )
    return bars.select(
        F.col("symbol").alias("message_key"),
        to_json_with_nulls(payload).alias("payload"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``is_object``, ``symbol`` and the ``*_text`` columns parsed from each ``payload``.

    A payload that is not a single complete UTF-8 JSON object yields null fields; truncated
    payloads are not partially parsed.
    """
    text = F.try_validate_utf8(F.col("payload").cast("string"))
    payload = parse_object(quote_numbers(text), PAYLOAD_FIELDS)
    parsed = with_columns_no_pushdown(messages, {"members": payload})
    fields = (f"members.`{name}`" for name in SOURCE_NAMES)
    return normalize_columns(
        parsed.selectExpr(
            *messages.columns, "members IS NOT NULL AS is_object", *fields
        )
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``is_object`` and the typed bar fields to every message."""
    return cast_bars(decode_messages(messages))


def message_bars(messages: DataFrame) -> DataFrame:
    """Extract complete bars and their arrival order from messages, including redeliveries."""
    # Adding zero normalizes -0.0 to 0.0; streaming state would treat them as different values.
    fields = (
        f"{name} + 0.0D AS {name}" if name in PRICES else name for name in BAR_FIELDS
    )
    return drop_incomplete(parse_messages(messages)).selectExpr(*fields, *ARRIVAL_ORDER)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse messages, setting ``reason`` and ``bad_fields`` on those without a complete bar."""
    any_missing = F.expr(
        " OR ".join(f"{name} IS NULL" for name in TEXT_COLUMNS.values())
    )
    typed = cast_bars(decode_messages(messages).withColumn("any_absent", any_missing))
    reason = (
        F.when(F.col("payload").isNull(), "no_payload")
        .when(~F.col("is_object"), "malformed_json")
        .when(F.col("any_absent"), "missing_field")
        .when(~is_complete(), "bad_value")
    )
    bad_names = F.concat_ws(
        ",", *(F.when(~is_complete([field]), field) for field in BAR_FIELDS)
    )
    bad_fields = F.when(F.col("is_object") & ~is_complete(), bad_names)
    return typed.withColumns({"reason": reason, "bad_fields": bad_fields}).drop(
        "any_absent"
    )
