"""Stateful stream processing of bars per symbol, with each symbol's recent bars as state.

A bar is accepted if its date is later than that of every earlier message for its symbol. Only the
first message per symbol and date can qualify, so each input chunk is deduplicated on that key.
Task memory is therefore bounded by the number of dates, regardless of a symbol's message volume.
"""

import warnings
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketbars.operators.columns import with_columns_no_pushdown
from marketbars.runtime import union_all
from marketbars.schema import ARRIVAL_ORDER, BAR_FIELDS, DAY_KEY
from marketbars.streaming.repeats import (
    deduplicate_chunks_and_flag_first,
    deduplicate_within_chunks,
)

# Takes the number of newly accepted bars, a matrix of measures ending with those bars, and the
# integer state it last returned for the symbol. Returns the new bars' features and the new state.
FeatureFunction = Callable[[int, np.ndarray, int], tuple[dict[str, np.ndarray], int]]

_STATE_FIELDS = "last_day INT, recent BINARY, memo INT"
_INITIAL_STATE = (-(2**31), b"", 0)


def process_bars_with_state(
    bars: DataFrame,
    measures: Sequence[str],
    lookback: int,
    feature_fn: FeatureFunction,
    feature_schema: str,
) -> DataFrame:
    """Return the accepted bars with features computed by ``feature_fn`` over ``lookback`` bars.

    ``feature_schema`` is the DDL string for the feature columns.
    """
    candidate_bars = deduplicate_within_chunks(
        bars.select(*DAY_KEY, *measures, *ARRIVAL_ORDER), DAY_KEY, ARRIVAL_ORDER
    )
    return _apply_with_state(
        candidate_bars, measures, lookback, feature_fn, feature_schema
    )


def process_all_bars_with_state(
    bars: DataFrame,
    measures: Sequence[str],
    lookback: int,
    feature_fn: FeatureFunction,
    feature_schema: str,
    is_usable: Column | None = None,
) -> DataFrame:
    """Process usable bars like ``process_bars_with_state``, and also emit a row per distinct bar.

    Use ``split_batch`` to separate the accepted bars from the rest.
    """
    flagged_bars = bars.withColumn(
        "is_usable", F.lit(True) if is_usable is None else is_usable
    )
    flagged_bars = flagged_bars.select(*BAR_FIELDS, *ARRIVAL_ORDER, "is_usable")
    deduplicated = deduplicate_chunks_and_flag_first(
        flagged_bars, BAR_FIELDS, ARRIVAL_ORDER, group=[*DAY_KEY, "is_usable"]
    )
    # Both branches reuse this shuffle, so messages are parsed only once. This only works if the
    # filter is not pushed down below the shuffle.
    repartitioned = deduplicated.repartition(*BAR_FIELDS)
    candidate_bars = with_columns_no_pushdown(
        repartitioned, {"leads": F.col("is_first") & F.col("is_usable")}
    ).where("leads")
    candidate_bars = candidate_bars.select(*BAR_FIELDS, *ARRIVAL_ORDER)
    accepted_bars = _apply_with_state(
        candidate_bars, measures, lookback, feature_fn, feature_schema
    )
    new_bars = repartitioned.dropDuplicates(list(BAR_FIELDS))
    return union_all([accepted_bars.withColumn("is_accepted", F.lit(True)), new_bars])


def split_batch(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a ``process_all_bars_with_state`` batch into accepted bars and other new bars.

    The second DataFrame contains only the bar fields.
    """
    accepted_bars = batch_df.where("is_accepted")
    new_bars = batch_df.where("is_accepted IS NULL")
    return accepted_bars, new_bars.select(*BAR_FIELDS).join(
        accepted_bars, list(BAR_FIELDS), "anti"
    )


def _apply_with_state(
    candidate_bars: DataFrame,
    measures: Sequence[str],
    lookback: int,
    feature_fn: FeatureFunction,
    feature_schema: str,
) -> DataFrame:
    measures = list(measures)

    def process_group(
        _, chunks: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        # Spark pads the output with empty rows, which triggers a pandas warning in every task.
        warnings.filterwarnings(
            "ignore", "The behavior of DataFrame concatenation", FutureWarning
        )
        last_day, history_bytes, feature_state = state.getOption or _INITIAL_STATE
        new_bars = _drop_late_bars(chunks, last_day)
        if len(new_bars):
            history = np.frombuffer(history_bytes).reshape(-1, len(measures))
            values = np.vstack([history, new_bars[measures].to_numpy(float)])
            features, feature_state = feature_fn(len(new_bars), values, feature_state)
            state.update(
                (
                    int(new_bars["trade_date"].iloc[-1]),
                    values[-lookback:].tobytes(),
                    int(feature_state),
                )
            )
            yield pd.concat(
                [new_bars, pd.DataFrame(features, index=new_bars.index)], axis=1
            )

    # Pass dates and timestamps as integers, which pandas can represent for any year and time zone.
    with_epoch_days = candidate_bars.withColumn("trade_date", F.unix_date("trade_date"))
    encoded_bars = with_epoch_days.withColumn(
        "published_at", F.unix_micros("published_at")
    )
    output_schema = ", ".join(
        [*(f"{name} {dtype}" for name, dtype in encoded_bars.dtypes), feature_schema]
    )
    return (
        encoded_bars.groupBy("symbol")
        .applyInPandasWithState(
            process_group,
            output_schema,
            _STATE_FIELDS,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("trade_date", F.date_from_unix_date("trade_date"))
        .withColumn("published_at", F.timestamp_micros("published_at"))
    )


def trailing_means(values: np.ndarray, period: int, count: int) -> np.ndarray:
    """Return trailing means for the last ``count`` rows, or NaN where the window is incomplete."""
    required_rows = count + period - 1
    padding = np.full((max(required_rows - len(values), 0), values.shape[1]), np.nan)
    with np.errstate(invalid="ignore", over="ignore"):
        return sliding_window_view(
            np.vstack([padding, values[-required_rows:]]), period, 0
        ).mean(axis=2)


def _drop_late_bars(chunks: Iterable[pd.DataFrame], last_day: int) -> pd.DataFrame:
    """Keep only bars dated after both ``last_day`` and every bar that arrived earlier.

    A bar found to be late stays late, so chunks can be merged and filtered incrementally.
    """
    accepted_bars = None
    for chunk in chunks:
        rows = (
            chunk
            if accepted_bars is None
            else pd.concat([accepted_bars, chunk], ignore_index=True)
        )
        sort_indices = np.lexsort(
            [rows[name].to_numpy() for name in reversed(ARRIVAL_ORDER)]
        )
        days = rows["trade_date"].to_numpy()[sort_indices]
        prev_max_day = np.maximum.accumulate(np.append(last_day, days[:-1]))
        accepted_bars = rows.take(sort_indices[days > prev_max_day])
    return accepted_bars
