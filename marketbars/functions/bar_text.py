"""Parse dates, prices and volumes from strings. Invalid input returns null and never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"^ *((?!0000)\d{4}-\d{2}-\d{2})(?:[ T]\d{1,2}:\d{2}.*)? *\z"
_PRICE_PATTERN = (
    r"^ *(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|-?Infinity) *\z"
)
_INTEGER_PATTERN = r"^ *[+-]?\d++ *\z"
# Capture groups: sign, integer digits, fractional digits, exponent.
_NUMBER_PARTS_PATTERN = r"^ *([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))? *\z"
_MAX_LONG_DIGITS = 19


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, ignoring any trailing time and time zone."""
    return F.regexp_extract(text, _DATE_PATTERN, 1).try_cast("date")


def parse_price(text: Column) -> Column:
    """Parse a decimal, ``NaN`` or infinity. A plain cast would also accept ``1d`` or ``inf``."""
    return F.when(text.rlike(_PRICE_PATTERN), text.try_cast("double"))


def parse_volume(text: Column) -> Column:
    """Parse a decimal number and truncate it to a 64-bit integer, returning null on overflow.

    The decimal point is shifted in the string because casting to double or decimal would round.
    """
    sign, int_part, frac_part, exponent = (
        F.regexp_extract(text, _NUMBER_PARTS_PATTERN, n) for n in range(1, 5)
    )
    digits = F.concat(int_part, frac_part)
    point_pos = F.length(int_part) + F.coalesce(exponent.try_cast("double"), F.lit(0))
    width = F.greatest(
        F.lit(0), F.least(point_pos, F.length(digits) + _MAX_LONG_DIGITS)
    ).cast("int")
    truncated = F.concat(sign, F.lit("0"), F.rpad(digits, width, "0"))
    int_text = F.when(text.rlike(_INTEGER_PATTERN), text).when(
        text.rlike(_NUMBER_PARTS_PATTERN), truncated
    )
    return int_text.try_cast("bigint")


def format_price(price: Column) -> Column:
    """Format a price to eight decimal places, or as ``NaN``, ``Infinity`` or ``-Infinity``."""
    return F.when(price.isNotNull(), F.format_string("%.8f", price))
