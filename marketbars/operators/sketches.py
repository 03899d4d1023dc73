"""Approximate statistics. Tasks shuffle fixed-size sketches instead of raw values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.calendar import (
    CALENDAR_KEYS,
    MICROS_PER_SECOND,
    floor_to_units,
)
from marketbars.functions.numbers import is_finite
from marketbars.operators.calendar_reports import (
    PERIOD_KEY,
    aggregate_by_level,
    with_calendar,
)
from marketbars.operators.joins import join_lookup

# A KLL sketch of this size has a rank error of about 0.15%.
QUANTILE_SKETCH_SIZE = 2_000
# A theta sketch is exact up to 2**14 distinct values and has a standard error of 0.8% above that.
DISTINCT_SKETCH_BITS = 14
# A frequent-items sketch of this size has a count error below 0.1% of the total row count.
TRACKED_NAMES = 10_000
DELAY_ACCURACY = 10_000


def estimate_calendar_quantiles(
    df: DataFrame, percentiles: tuple[int, ...] = (50, 95)
) -> DataFrame:
    """Estimate close and volume percentiles at all four calendar levels, without interpolation."""
    column_types = {"close": "double", "volume": "bigint"}
    valid_df = df.filter("trade_date IS NOT NULL AND volume IS NOT NULL")
    sketch_exprs = ["count(*) AS n_rows"]
    merge_exprs = ["sum(n_rows) AS n_rows"]
    quantile_exprs = []
    for name, dtype in column_types.items():
        sketch_exprs.append(
            f"kll_sketch_agg_{dtype}({name}, {QUANTILE_SKETCH_SIZE}) AS {name}"
        )
        merge_exprs.append(
            f"kll_merge_agg_{dtype}({name}, {QUANTILE_SKETCH_SIZE}) AS {name}"
        )
        quantile_exprs += [
            f"kll_sketch_get_quantile_{dtype}({name}, {percentile / 100}D) AS {name}_p{percentile}"
            for percentile in percentiles
        ]
    rollup_df = _roll_up(
        valid_df.filter(is_finite(F.col("close"))), sketch_exprs, merge_exprs
    )
    return rollup_df.selectExpr(*PERIOD_KEY, "n_rows", *quantile_exprs)


def estimate_active_stocks(df: DataFrame) -> DataFrame:
    """Estimate distinct stock and stock-day counts at all four calendar levels.

    Duplicate rows do not affect the estimates.
    """
    distinct_keys = {
        "approx_stocks": "symbol",
        "approx_stock_days": "symbol, trade_date",
    }
    sketch_exprs = ["count(*) AS n_rows"]
    merge_exprs = ["sum(n_rows) AS n_rows"]
    for name, key in distinct_keys.items():
        sketch_exprs.append(
            f"theta_sketch_agg(xxhash64({key}), {DISTINCT_SKETCH_BITS}) AS {name}"
        )
        union_expr = f"theta_union_agg({name}, {DISTINCT_SKETCH_BITS})"
        merge_exprs.append(f"theta_sketch_estimate({union_expr}) AS {name}")
    return _roll_up(
        df.filter("symbol IS NOT NULL AND trade_date IS NOT NULL"),
        sketch_exprs,
        merge_exprs,
    )


def find_heavy_hitters(requests: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the stock names that account for at least ``min_share`` of a period's requests.

    The result may also include names slightly below the threshold.
    """
    cutoff = 0.75 * min_share
    top_k_expr = f"approx_top_k(stockname, {int(2 / cutoff)}, {TRACKED_NAMES}) AS top"
    return (
        requests.groupBy("period")
        .agg(F.expr(top_k_expr), F.count("*").alias("n_period_requests"))
        .selectExpr(
            "period", "inline(top) AS (stockname, approx_requests)", "n_period_requests"
        )
        .filter(F.col("approx_requests") >= cutoff * F.col("n_period_requests"))
    )


def estimate_publish_delays(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Estimate monthly statistics for the delay in seconds from market close to bar publication."""
    joined_df = join_lookup(bars, trading_days, ["trade_date"])
    delay = floor_to_units(
        F.unix_micros("published_at") - F.unix_micros("closes_at"), MICROS_PER_SECOND
    )
    percentiles = (50, 95, 99)
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        with_calendar(joined_df)
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("n_messages"),
            F.max(delay).alias("max_delay"),
            F.percentile_approx(delay, probabilities, DELAY_ACCURACY).alias("delays"),
        )
        .withColumns(
            {f"delay_p{p}": F.col("delays")[i] for i, p in enumerate(percentiles)}
        )
        .drop("delays")
    )


def _roll_up(
    df: DataFrame, sketch_exprs: list[str], merge_exprs: list[str]
) -> DataFrame:
    """Build weekly sketches once, then merge them for the coarser calendar levels."""
    weekly_df = (
        with_calendar(df).groupBy(*CALENDAR_KEYS).agg(*map(F.expr, sketch_exprs))
    )
    return aggregate_by_level(weekly_df, [F.expr(expr) for expr in merge_exprs])
