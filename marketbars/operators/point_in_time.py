"""Point-in-time lookups of moving averages that account for late-arriving bars.

The latest bars of a dataset can be derived from the latest bars of its partitions. A skewed
stock's bars and requests are therefore split by time into blocks, each seeded with a short summary
of the preceding blocks so that they can run in parallel. Every other stock is a single block.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.joins import join_lookup
from marketbars.operators.numbering import number_rows
from marketbars.runtime import group_row_limit, materialize, union_all
from marketbars.schema import BAR_ORDER, PERIODS

MIN_TIME = -(2**63)
_CLOSE_INDEX = BAR_ORDER.index("close")


def get_latest_bars(bars: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Return the latest ``count`` bars per key. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(F.desc, BAR_ORDER))
    )
    return bars.withColumn("place", row_number).filter(F.col("place") <= count)


def lookup_as_of(
    bars: DataFrame,
    requests: DataFrame,
    depth: int = max(PERIODS),
    weights: DataFrame | None = None,
) -> DataFrame:
    """Evaluate each request against its stock's distinct bars at or before the request ``time``.

    A request has a ``request_id``, ``symbol``, ``time`` and a ``period`` of at most ``depth``.
    The result holds the number of matching bars, the latest trade date and the period's close SMA.
    Pass ``weights`` to skip a counting pass: rows of ``symbol`` and ``n_bars`` that sum to each
    stock's bar count.
    """

    def evaluate_block(events: pa.Table) -> pa.Table:
        events = events.sort_by("time")
        bar_rows = events.filter(events["request_id"].is_null())
        request_rows = events.filter(events["request_id"].is_valid())
        arrivals = list(
            zip(*(bar_rows[name].to_numpy().tolist() for name in BAR_ORDER))
        )
        totals = np.append(0, bar_rows["n_bars"].to_numpy()).cumsum().tolist()
        ends = np.searchsorted(
            bar_rows["time"].to_numpy(), request_rows["time"].to_numpy(), side="right"
        )
        recent, results = [], []
        ids = request_rows["request_id"].to_pylist()
        periods = request_rows["period"].to_pylist()
        for request_id, period, start, end in zip(ids, periods, [0, *ends], ends):
            if start < end:
                recent = sorted(recent + arrivals[start:end])[-depth:]
            closes = [bar[_CLOSE_INDEX] for bar in recent[-period:]]
            mean = sum(closes) / len(closes) if len(closes) == period else None
            results.append(
                (request_id, totals[end], recent[-1][0] if recent else None, mean)
            )
        dtypes = {
            "request_id": "int64",
            "n_rows": "int64",
            "day": "int32",
            "mean": "double",
        }
        result_type = pa.struct(
            {name: pa.type_for_alias(dtype) for name, dtype in dtypes.items()}
        )
        return pa.Table.from_struct_array(pa.array(results, result_type))

    weights = bars.selectExpr("symbol", "1 AS n_bars") if weights is None else weights
    epoch_day_bars = bars.withColumn("trade_date", F.unix_date("trade_date"))
    events = union_all([epoch_day_bars.select("symbol", "time", *BAR_ORDER), requests])
    events = (
        join_lookup(
            events, _get_requested_symbols(requests, weights), ["symbol"], "left"
        )
        .withColumn("time", F.coalesce("time", F.lit(MIN_TIME)))
        .filter("request_id IS NOT NULL OR time <= last_asked")
        .select("symbol", "time", "request_id", "period", *BAR_ORDER, "is_busy")
    )
    regular = (
        events.filter("is_busy IS NOT TRUE")
        .drop("is_busy")
        .withColumn("block", F.lit(0))
    )
    skewed = _assign_blocks(events.filter("is_busy").drop("is_busy"))
    weighted = union_all([regular, skewed]).withColumn("n_bars", F.lit(1))
    blocks = union_all([weighted, _propagate_block_tails(skewed, depth)])
    result_df = blocks.groupBy("symbol", "block").applyInArrow(
        evaluate_block, "request_id BIGINT, n_rows BIGINT, day INT, mean DOUBLE"
    )
    output_exprs = (
        "date_from_unix_date(day) AS last_trade_date",
        "mean AS last_close_sma",
    )
    return result_df.selectExpr("request_id", "n_rows", *output_exprs)


def _get_requested_symbols(requests: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each requested stock's latest request time and whether it needs multiple blocks."""
    time = F.coalesce("time", F.lit(MIN_TIME)).alias("time")
    request_weights = requests.select("symbol", time, F.lit(1).alias("n_bars"))
    is_skewed = F.sum("n_bars") > group_row_limit(requests.sparkSession)
    return (
        union_all([request_weights, weights.select("symbol", "n_bars")])
        .groupBy("symbol")
        .agg(F.max("time").alias("last_asked"), is_skewed.alias("is_busy"))
        .filter("last_asked IS NOT NULL")
    )


def _assign_blocks(events: DataFrame) -> DataFrame:
    """Add each event's ``block``, materializing first because a range sort reads its input twice."""
    order_by = ["symbol", "time", "request_id", *BAR_ORDER]
    block = f"position DIV {group_row_limit(events.sparkSession)} AS block"
    return number_rows(materialize(events), order_by, "position").selectExpr(
        *events.columns, block
    )


def _propagate_block_tails(events: DataFrame, depth: int) -> DataFrame:
    """Copy each block's latest ``depth`` bars to all later blocks of the same stock.

    The latest bar carries the source block's total bar count in ``n_bars``; the others carry 0.
    """
    keys = ["symbol", "block"]
    sizes = events.groupBy(*keys).agg(F.count("close").alias("size"))
    sizes = sizes.withColumn(
        "last_block", F.max("block").over(Window.partitionBy("symbol"))
    )
    return (
        get_latest_bars(events.filter("request_id IS NULL"), keys, depth)
        .join(sizes.filter("block < last_block"), keys)
        .withColumn("n_bars", F.expr("IF(place = 1, size, 0)"))
        .withColumn("block", F.expr("explode(sequence(block + 1, last_block))"))
        .drop("place", "size", "last_block")
    )
