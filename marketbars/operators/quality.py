"""What is wrong with the stored bars: faults, conflicts and gaps that reach the averages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.operators.cleaning import (
    stock_history_window,
    drop_incomplete,
    is_complete,
    is_valid_symbol_length,
)
from marketbars.operators.joins import join_lookup
from marketbars.operators.numbering import number_rows
from marketbars.schema import BAR_FIELDS, BAR_ORDER, LOAD_ORDER, PRICES

# What fits a compact relational row: four digits before the point, and a 32-bit volume.
NARROW_PRICE_LIMIT = 10_000
NARROW_VOLUME_RANGE = (-(2**31), 2**31 - 1)


def has_invalid_range() -> Column:
    """Whether a bar opens or closes outside of its own low and high."""
    return F.expr("least(open, close) < low OR greatest(open, close) > high")


def build_quality_report(stored: DataFrame) -> DataFrame:
    """Per stock: the rows that cleaning removes, and the suspect bars that it lets through."""
    complete = F.col("complete")
    fields = (F.when(complete, F.col(field)).alias(field) for field in BAR_ORDER)
    checked = stored.withColumn("complete", is_complete())
    bars = checked.groupBy("symbol", "complete", *fields).count()

    lowest = F.least(*PRICES)
    highest = F.greatest(*PRICES)
    suspicions = {
        "n_bad_range": has_invalid_range(),
        "n_bad_sign": (lowest <= 0) | (F.col("volume") < 0),
        "n_too_large": (F.greatest(highest, -lowest) >= NARROW_PRICE_LIMIT)
        | ~F.col("volume").between(*NARROW_VOLUME_RANGE)
        | ~is_valid_symbol_length(),
    }
    return bars.groupBy("symbol").agg(
        F.expr("sum(count) AS n_rows"),
        F.expr("sum(IF(complete, 0, count)) AS n_incomplete"),
        F.expr("count_if(complete) AS n_bars"),
        F.expr("sum(IF(complete, count - 1, 0)) AS n_repeats"),
        *(F.count_if(complete & test).alias(name) for name, test in suspicions.items()),
    )


def find_conflicts(stored: DataFrame) -> DataFrame:
    """The stock dates with several different complete bars, and the one loaded last."""
    versions = (
        drop_incomplete(stored)
        .groupBy(*BAR_FIELDS)
        .agg(
            F.count("*").alias("copies"),
            F.max(F.struct(*LOAD_ORDER, "close")).alias("latest"),
        )
    )
    return (
        versions.groupBy("symbol", "trade_date")
        .agg(
            F.count("*").alias("n_versions"),
            F.sum("copies").alias("n_rows"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
            F.max("latest")["bar_id"].alias("latest_bar_id"),
            F.max("latest")["close"].alias("latest_close"),
        )
        .filter("n_versions > 1")
    )


def find_gaps(stored: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Each run of open days without a complete bar, between a stock's first and last bar.

    Only the days between two neighbouring bars are looked up, so no stock is paired with the
    whole calendar.
    """
    open_days = number_rows(trading_days.select("trade_date"), ["trade_date"], "day_no")
    # A bar far outside the calendar counts as lying just outside, which leaves the same gaps.
    before, after = open_days.selectExpr(
        "min(trade_date) - 1", "max(trade_date) + 1"
    ).first()
    clamped = F.least(F.greatest("trade_date", F.lit(before)), F.lit(after))
    between = (
        drop_incomplete(stored)
        .select("symbol", clamped.alias("trade_date"))
        .distinct()
        .withColumn(
            "step",
            F.datediff(F.lead("trade_date").over(stock_history_window()), "trade_date"),
        )
        .filter("step > 1")
        .selectExpr(
            "symbol", "trade_date", "explode(sequence(1, step - 1)) AS days_later"
        )
        .selectExpr("symbol", "date_add(trade_date, days_later) AS trade_date")
    )
    missing = join_lookup(between, open_days, ["trade_date"])
    return (
        missing.withColumn(
            "run", F.col("day_no") - F.row_number().over(stock_history_window())
        )
        .groupBy("symbol", "run")
        .agg(
            F.min("trade_date").alias("gap_start"),
            F.max("trade_date").alias("gap_end"),
            F.count("*").cast("int").alias("n_days"),
        )
        .drop("run")
    )
