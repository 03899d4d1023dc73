"""Test text parsing. The malformed values, lines and keys are synthetic."""

import csv
import json
import math
from datetime import date, timedelta
from random import Random
from urllib.parse import unquote_plus

from pyspark.sql import functions as F

from marketbars.functions import bar_text, csv_text, object_keys
from marketbars.functions.calendar import sunday_week
from marketbars.operators.cleaning import normalize_columns
from marketbars.operators.messages import (
    decode_messages,
    encode_messages,
    parse_messages,
)
from tests.made_up import frame


def evaluate_column_function(
    spark, column_fn, inputs, data_type: str = "STRING"
) -> dict:
    df = frame(spark, [(value,) for value in inputs], f"value {data_type}")
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def random_texts(tokens: list[str], num_samples: int, max_tokens: int) -> set[str]:
    rng = Random(1)
    return {
        "".join(rng.choices(tokens, k=rng.randint(1, max_tokens)))
        for _ in range(num_samples)
    }


def test_parse_date(spark):
    expected = {
        " 2024-02-29 ": date(2024, 2, 29),
        "2023-01-03 16:00:00": date(2023, 1, 3),
        "2023-01-03T23:59:59.5-11:00": date(2023, 1, 3),
        **dict.fromkeys(
            ["2023-02-29", "01/03/2023", "2023-1-3", "2023", "2023-01-03x", "", None]
        ),
    }
    assert evaluate_column_function(spark, bar_text.parse_date, expected) == expected


def test_parse_price(spark):
    expected = {
        " 10.50 ": 10.5,
        "+.5": 0.5,
        "5.": 5.0,
        "-1E-2": -0.01,
        "-Infinity": -math.inf,
        **dict.fromkeys(
            ["12,50", "$12.50", "NA", "-", ".", "1d", "1f", "inf", "nan", "0x1p3", ""]
        ),
    }
    assert evaluate_column_function(spark, bar_text.parse_price, expected) == expected


def test_parse_volume_truncates_without_rounding(spark):
    expected = {
        "100.0": 100,
        " 1.5E3 ": 1500,
        "-7.9": -7,
        "15e-1": 1,
        "+007": 7,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys([".9", "0e999", "0." + "9" * 50], 0),
        **dict.fromkeys(
            [str(2**63), "1e19", "1e99999999999", "NaN", "Infinity", "e5", ""]
        ),
    }
    assert evaluate_column_function(spark, bar_text.parse_volume, expected) == expected


def test_weeks_start_on_sunday(spark):
    days = [
        date(1995, 1, 1) + timedelta(days=day_offset) for day_offset in range(366 * 30)
    ]
    assert evaluate_column_function(spark, sunday_week, days, "DATE") == {
        d: int(d.strftime("%U")) for d in days
    }


def test_decode_key_matches_unquote_plus(spark):
    tokens = [*"%+aé𝒳/", "%2B", "%25", "%C3", "%a9", "%E2%82", "%FF", "%2", "%-1"]
    expected = {key: unquote_plus(key) for key in random_texts(tokens, 2000, 5)}
    assert evaluate_column_function(spark, object_keys.decode_key, expected) == expected


def test_csv_field_splitting_matches_csv_reader(spark):
    fields = [",", "a,", " b ,", '"",', '"c,d",', '"e""f",', '"""",', 'g"h,']
    lines = {line[:-1] for line in random_texts(fields, 500, 5)} - {""}
    expected = {line: next(csv.reader([line])) for line in lines}
    assert evaluate_column_function(spark, csv_text.cells, lines) == expected


def test_decode_messages_preserves_text_of_unquoted_numbers(spark):
    payloads = [
        (b'{"Open": 10.50, "Volume":1.5E3, "Low" :-0, "StockName":"\\"Open\\":1"}',)
    ]
    decoded_df = decode_messages(frame(spark, payloads, "payload BINARY"))
    row = decoded_df.select("open_text", "volume_text", "low_text", "symbol").first()
    assert row == ("10.50", "1.5E3", "-0", '"Open":1')


def test_normalize_columns_uses_first_non_null_alias(spark):
    schema = "AdjClose STRING, `Adj Close` STRING, AdjClose_rate STRING, note STRING"
    row = normalize_columns(frame(spark, [(None, "2", "3", "kept")], schema)).first()
    assert (row.adj_close_text, row.symbol, row.note) == ("2", None, "kept")
