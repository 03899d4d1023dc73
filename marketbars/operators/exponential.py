"""Exponential moving averages (EMAs), computed in parallel across each stock's history.

Each value depends on the previous one, but the recurrence is linear: an EMA is a weighted sum of
all closes so far, with weights that decay by a fixed factor per bar. Each history can therefore be
split into blocks. A running sum accumulates the contributions within a block, and one row per block
carries over the decayed contribution of the preceding blocks.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.numbers import is_finite
from marketbars.operators.series import Series
from marketbars.runtime import materialize
from marketbars.schema import PERIODS

# On a natural log scale: the maximum decay within a block, and the decay that underflows a double.
_MAX_BLOCK_DECAY = 100
_UNDERFLOW_DECAY = 746


def exponential_moving_averages(
    series: Series, periods: Sequence[int] = PERIODS
) -> DataFrame:
    """Add ``close_ema_<n>``, seeded with the SMA at bar n, with smoothing ``2 / (n + 1)``."""
    if min(periods) < 2:
        raise ValueError(f"periods must be at least 2, got {periods!r}")
    decay = {n: (n - 1) / (n + 1) for n in periods}
    block_size = int(_MAX_BLOCK_DECAY / -math.log(min(decay.values())))
    columns = ("symbol", "bar_no", "trade_date", "close")
    bars_df = materialize(series.numbered("bar_no").rows().select(*columns))
    bars_df = bars_df.withColumn("block", F.expr(f"(bar_no - 1) DIV {block_size}"))
    bar_no = F.col("bar_no")

    def decay_to_block_end(n: int) -> Column:
        return F.pow(F.lit(decay[n]), (F.col("block") + 1) * block_size - bar_no)

    def contribution_at_block_end(n: int) -> Column:
        weight = F.when(bar_no <= n, F.pow(F.lit(decay[n]), bar_no - n) / n).otherwise(
            2 / (n + 1)
        )
        return F.col("close") * weight * decay_to_block_end(n)

    contributions = {n: contribution_at_block_end(n) for n in periods}
    block_window = Window.partitionBy("symbol", "block").orderBy("bar_no")
    block_window = block_window.rowsBetween(Window.unboundedPreceding, 0)

    def compute_ema(n: int) -> Column:
        sum_at_block_end = F.sum(contributions[n]).over(block_window) + F.coalesce(
            f"carried_{n}", F.lit(0.0)
        )
        return F.when(bar_no >= n, sum_at_block_end / decay_to_block_end(n)).alias(
            f"close_ema_{n}"
        )

    carryover_df = _compute_block_carryover(
        bars_df, contributions, {n: decay[n] ** block_size for n in periods}, block_size
    )
    return bars_df.join(carryover_df, ["symbol", "block"], "left").select(
        *columns, *map(compute_ema, periods)
    )


def _compute_block_carryover(
    bars_df: DataFrame,
    contributions: Mapping[int, Column],
    block_decay: Mapping[int, float],
    block_size: int,
) -> DataFrame:
    """Compute the decayed contribution of all preceding blocks at the end of each block.

    Each block's total is propagated until its weight underflows to zero. An infinite close never
    decays.
    """
    close = F.col("close")
    full_blocks_df = (
        bars_df.groupBy("symbol", "block")
        .agg(
            F.count("*").alias("n_bars"),
            *(
                F.sum(F.when(is_finite(close), contributions[n])).alias(f"total_{n}")
                for n in contributions
            ),
        )
        .filter(F.col("n_bars") == block_size)
    )
    max_distance = math.ceil(_UNDERFLOW_DECAY / -math.log(max(block_decay.values())))
    decayed_totals = {
        n: F.col(f"total_{n}") * F.pow(F.lit(block_decay[n]), "distance")
        for n in contributions
    }
    carryover_df = (
        full_blocks_df.withColumn(
            "distance", F.explode(F.sequence(F.lit(1), F.lit(max_distance)))
        )
        .groupBy("symbol", (F.col("block") + F.col("distance")).alias("block"))
        .agg(
            *(
                F.coalesce(F.sum(decayed_totals[n]), F.lit(0.0)).alias(f"finite_{n}")
                for n in contributions
            )
        )
    )
    first_infinities_df = (
        bars_df.filter(~is_finite(close))
        .groupBy("symbol")
        .agg(
            F.min(F.when(close > 0, F.col("block"))).alias("first_up"),
            F.min(F.when(close < 0, F.col("block"))).alias("first_down"),
        )
    )
    pos_inf = F.when(F.col("block") > F.col("first_up"), math.inf).otherwise(0.0)
    neg_inf = F.when(F.col("block") > F.col("first_down"), -math.inf).otherwise(0.0)
    totals = (
        (F.col(f"finite_{n}") + pos_inf + neg_inf).alias(f"carried_{n}")
        for n in contributions
    )
    return carryover_df.join(first_infinities_df, "symbol", "left").select(
        "symbol", "block", *totals
    )
