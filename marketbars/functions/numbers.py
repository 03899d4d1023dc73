"""Floating-point comparisons that handle NaN, infinities and rounding error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

RELATIVE_TOLERANCE = 1e-9


def is_finite(value: Column) -> Column:
    """Check for a finite value. Spark orders NaN above infinity, so one test excludes both."""
    return F.abs(value) < math.inf


def is_positive(value: Column) -> Column:
    """Check whether a value is greater than zero and not NaN."""
    return (value > 0) & ~F.isnan(value)


def compare_to_baseline(value: Column, baseline: Column) -> Column:
    """Return ``up`` or ``down``, or null if either input is missing or they match within tolerance."""
    diff = value - baseline
    tolerance = F.greatest(F.abs(value), F.abs(baseline)) * RELATIVE_TOLERANCE
    is_different = ~F.isnan(diff) & (
        (F.abs(diff) > tolerance) | (F.abs(diff) == math.inf)
    )
    return F.when(is_different, F.when(diff > 0, "up").otherwise("down"))


def exceeds(value: Column, baseline: Column) -> Column:
    """Check whether the value exceeds the baseline by more than the tolerance. Never null."""
    return compare_to_baseline(value, baseline).eqNullSafe("up")
