"""Tests for edge-case inputs, using synthetic, adversarial messages and notifications."""

import json
import math
from datetime import date

from marketbars.operators import quality
from marketbars.operators.messages import decode_messages
from marketbars.operators.notifications import explode_notifications
from marketbars.operators.series import Series
from tests.made_up import bar, bar_frame, day, frame, notice_frame, record


def decode_payloads(spark, *payloads: str) -> list[tuple]:
    messages_df = frame(spark, enumerate(payloads), "message_id BIGINT, payload STRING")
    decoded_df = decode_messages(messages_df).orderBy("message_id")
    return decoded_df.select("is_object", "symbol", "open_text").collect()


def test_double_encoded_json_is_not_parsed_as_record(spark):
    record_json = json.dumps(record("a.csv"))
    notification = json.dumps(
        {"Records": [record_json, record("b,"), f"\n {record_json}"]}
    )
    notification = notification.replace(', "s3"', r', "\u00733"')
    records_df = explode_notifications(
        notice_frame(spark, {"n": notification})
    ).orderBy("record_no")
    expected = [("no_event_name", None), (None, "b,"), ("no_event_name", None)]
    assert records_df.select("reason", "object_key").collect() == expected


def test_number_text_is_preserved_under_escaped_keys_and_inside_strings(spark):
    payloads = (
        r'{"\u004fpen": 10.50}',
        r'{"StockName": "\"Open\": 1.0", "x": [1, {"y": 2}], "Open" : 1.50e1}',
        r'{"StockName": ":5\\", "Open":-0.10}',
    )
    expected = [
        (True, None, "10.50"),
        (True, '"Open": 1.0', "1.50e1"),
        (True, ":5\\", "-0.10"),
    ]
    assert decode_payloads(spark, *payloads) == expected


def test_payload_with_injected_end_sentinel_is_rejected(spark):
    assert decode_payloads(spark, '{"StockName":"A"},{"__end_of_text__":""}] junk') == [
        (False, None, None)
    ]


def test_gap_detection_is_bounded_by_calendar_for_extreme_dates(spark):
    trade_dates = (date.min, day(1), date.max)
    bars = [
        bar(f"S{n}", 0, 1)._replace(trade_date=trade_date)
        for n in range(3000)
        for trade_date in trade_dates
    ]
    calendar_df = frame(spark, [(day(n),) for n in range(4)], "trade_date DATE")
    gaps_df = quality.find_gaps(bar_frame(spark, bars), calendar_df).drop("symbol")
    gap_counts = gaps_df.groupBy(gaps_df.columns).count().collect()
    assert sorted(gap_counts) == [(day(0), day(0), 1, 3000), (day(2), day(3), 2, 3000)]
