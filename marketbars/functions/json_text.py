"""Strict JSON parsing and lossless JSON serialization."""

import math
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Use a random field name so producers cannot forge the sentinel.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"


def parse_object(text: Column, fields: str) -> Column:
    """Parse ``text`` into a struct of the DDL ``fields``; null unless it is a single JSON object.

    ``from_json`` stops after the first value, so it accepts trailing garbage. Wrapping the text in
    an array that ends with a sentinel forces it to consume the entire input.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":""}}]'))
    elements = F.from_json(
        wrapped,
        f"ARRAY<STRUCT<{fields}, {_END_SENTINEL} STRING>>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_object(parsed: Column) -> Column:
        is_valid = (F.size(parsed) == 2) & F.get(parsed, 1)[_END_SENTINEL].isNotNull()
        return F.when(is_valid, F.get(parsed, 0))

    # Bind the result to a lambda argument so the text is parsed once, not once per reference.
    return F.get(F.transform(F.array(elements), extract_single_object), 0)


def quote_numbers(text: Column) -> Column:
    """Quote all numeric field values so that ``10.50`` is not read back as ``10.5``.

    Each match is anchored to the end of the previous one and skips over string literals.
    """
    skip_pattern = rf'(?:[^"]++|"{_STRING_TAIL_PATTERN}(?!\s*+:\s*+[-\d]))*+'
    number_pattern = (
        rf'\G({skip_pattern}"{_STRING_TAIL_PATTERN}\s*+:\s*+)({_JSON_NUMBER_PATTERN})'
    )
    quoted = F.regexp_replace(text, number_pattern, '$1"$2"')
    # Most inputs have no unquoted numbers, and checking costs a third as much as replacing.
    return F.when(text.rlike(r'"\s*+:\s*+[-\d]'), quoted).otherwise(text)


def mark_quoted_elements(text: Column) -> Column:
    """Prefix string array elements with ``!`` if they could be mistaken for nested JSON.

    With an ``ARRAY<STRING>`` schema, Spark returns an object as its JSON text, making it
    indistinguishable from a string containing that text.
    """
    open_quote_pattern = (
        rf'([\[,]\s*+")(?= *+[\\{{\[])(?={_STRING_TAIL_PATTERN}\s*+[,\]])'
    )
    return F.regexp_replace(text, open_quote_pattern, "$1!")


def to_json_with_nulls(value: Column) -> Column:
    """Serialize a value as compact JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def format_json_number(value: Column) -> Column:
    """Format a number as JSON, writing infinities as +/-1e999 and NaN or missing values as null."""
    return (
        F.when(F.abs(value.cast("double")) < math.inf, value.cast("string"))
        .when(value == math.inf, "1e999")
        .when(value == -math.inf, "-1e999")
        .otherwise("null")
    )
