"""Test data builders. All stocks, prices, buckets and notifications are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple
from urllib.parse import quote_plus

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketbars.schema import BAR_SCHEMA
from marketbars.sources.dataset import MESSAGE_SCHEMA, NOTIFICATION_SCHEMA

FIRST_DAY = date(2024, 1, 1)
START = datetime(2024, 1, 1, tzinfo=UTC)
HEADER = "Date,StockName,Open,High,Low,Close,AdjClose,Volume"


class Bar(NamedTuple):
    symbol: str | None
    trade_date: date | None
    open: float | None
    high: float | None
    low: float | None
    close: float | None
    adj_close: float | None
    volume: int | None

    def members(self) -> dict[str, str | None]:
        """Return the bar's fields as strings, keyed by CSV header name."""
        values = (self.trade_date, self.symbol, *self[2:])
        return {name: _as_text(value) for name, value in zip(HEADER.split(","), values)}

    def payload(self) -> bytes:
        return json.dumps(self.members()).encode()

    def csv_line(self) -> str:
        return ",".join(value or "" for value in self.members().values())


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def bar(symbol: str, day_offset: int, close: float, volume: int = 1000) -> Bar:
    """Build a valid bar with distinct values in all six numeric fields."""
    close = float(close)
    prices = (close + 0.25, close + 1, close - 0.5, close, close / 2)
    return Bar(symbol, day(day_offset), *prices, volume)


def csv_file(bars: Iterable[Bar]) -> bytes:
    return "\n".join([HEADER, *(row.csv_line() for row in bars), ""]).encode()


def record(
    key: str,
    event: str = "ObjectCreated:Put",
    bucket: str | None = "prices",
    **object_fields
) -> dict:
    s3_object = {"key": quote_plus(key, safe="/"), **object_fields}
    return {"eventName": event, "s3": {"bucket": {"name": bucket}, "object": s3_object}}


def body(*records: dict | None) -> str:
    return json.dumps({"Records": records})


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def bar_frame(spark: SparkSession, bars: Iterable[Bar]) -> DataFrame:
    return frame(spark, bars, BAR_SCHEMA)


def message_frame(
    spark: SparkSession, bars: Iterable[Bar], first_id: int = 0
) -> DataFrame:
    """Build a DataFrame with one message per bar, timestamped one minute apart."""
    rows = (
        (message_id, START + timedelta(minutes=message_id), None, row.payload())
        for message_id, row in enumerate(bars, first_id)
    )
    return frame(spark, rows, MESSAGE_SCHEMA)


def notice_frame(
    spark: SparkSession, bodies: dict[str, str], sent_at: datetime = START
) -> DataFrame:
    return frame(
        spark,
        ((notice_id, sent_at, text) for notice_id, text in bodies.items()),
        NOTIFICATION_SCHEMA,
    )


def _as_text(value: object) -> str | None:
    if isinstance(value, float):
        return json.dumps(value)
    return None if value is None else str(value)
