"""Reporting calendar expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_KEYS = ("year", "quarter", "month", "week")

# Grouping keys for each report level.
LEVELS = {
    "YEARLY": CALENDAR_KEYS[:1],
    "QUARTERLY": CALENDAR_KEYS[:2],
    "MONTHLY": CALENDAR_KEYS[:3],
    "WEEKLY": CALENDAR_KEYS[:4],
}

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def sunday_week(day: Column) -> Column:
    """Return the non-ISO week number (0-53): the Sunday count from 1 January through ``day``."""
    return F.floor((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7).cast("int")


def calendar_keys(day: Column) -> dict[str, Column]:
    """Return a date's year, quarter, month and Sunday-based week, keyed by column name."""
    return {
        "year": F.year(day),
        "quarter": F.quarter(day),
        "month": F.month(day),
        "week": sunday_week(day),
    }


def level_label() -> Column:
    """Return the aggregation level of a grouping-sets row, even when its date is null."""
    return (
        F.when(F.grouping("quarter") == 1, "YEARLY")
        .when(F.grouping("month") == 1, "QUARTERLY")
        .when(F.grouping("week") == 1, "MONTHLY")
        .otherwise("WEEKLY")
    )


def floor_to_units(micros: Column, unit_micros: int) -> Column:
    """Convert microseconds to whole units, rounding toward negative infinity."""
    unit = F.lit(unit_micros)
    return F.call_function("div", micros - F.pmod(micros, unit), unit)


def utc_day(ts: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_to_units(F.unix_micros(ts), MICROS_PER_DAY).cast("int")
    )


def utc_hour(ts: Column) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_micros(
        floor_to_units(F.unix_micros(ts), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )
