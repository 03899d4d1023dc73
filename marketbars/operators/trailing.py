"""Rolling sums and means over trailing row windows."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marketbars.schema import MEASURES, PERIODS, sma_column

_FRAME_ROWS = 10
_WIDTH_GROWTH_FACTOR = 5
_DEPTH = "_depth"


def trailing_sums(
    rows: DataFrame,
    window: WindowSpec,
    values: Mapping[str, Column],
    spans: Sequence[int],
) -> DataFrame:
    """Add ``<name>_sum_<span>`` for every value and span; null until ``span`` rows are available.

    Spark recomputes a sliding frame for each row, so a span of 200 costs 200 additions. Here only
    10-row sums use a sliding frame. Five of them form a 50-row sum, and four of those a 200-row
    sum, all sharing one sort. Unlike a running total, this needs no subtraction, so a very large
    or infinite value only affects the windows that contain it.
    """
    widths = _partial_sum_widths(max(spans))
    span_segments = {span: list(_pieces(span, widths)) for span in spans}
    width_segments = {
        width: list(_pieces(width, [width // _WIDTH_GROWTH_FACTOR]))
        for width in widths[2:]
    }
    all_segments = {
        seg
        for segments in (*span_segments.values(), *width_segments.values())
        for seg in segments
    }

    def sum_segments(name: str, segments: list[tuple[int, int]]) -> Column:
        return F.expr(
            " + ".join(f"{_partial_sum_column(*seg)}.{name}" for seg in segments)
        )

    def build_partial_sums(width: int) -> Column:
        if width == 1:
            return F.struct(*(value.alias(name) for name, value in values.items()))
        if width in width_segments:
            return F.struct(
                *(
                    sum_segments(name, width_segments[width]).alias(name)
                    for name in values
                )
            )
        frame = window.rowsBetween(1 - width, 0)
        sums = (F.sum(value).over(frame).alias(name) for name, value in values.items())
        return F.when(F.row_number().over(window) >= width, F.struct(*sums))

    sums_df = rows
    for width in widths:
        sum_col = _partial_sum_column(width, 0)
        offsets = sorted(
            offset for size, offset in all_segments if size == width and offset
        )
        lag_cols = {
            _partial_sum_column(width, n): F.lag(sum_col, n).over(window)
            for n in offsets
        }
        sums_df = sums_df.withColumn(sum_col, build_partial_sums(width)).withColumns(
            lag_cols
        )
    totals = (
        sum_segments(name, segments).alias(f"{name}_sum_{span}")
        for span, segments in span_segments.items()
        for name in values
    )
    return sums_df.select(*rows.columns, *totals)


def trailing_means(
    rows: DataFrame,
    window: WindowSpec,
    periods: Sequence[int] = PERIODS,
    measures: Sequence[str] = MEASURES,
    inclusive: bool = False,
) -> DataFrame:
    """Add ``<measure>_sma_<period>``, the mean of ``period`` rows (one more if ``inclusive``)."""
    spans = _spans(periods, inclusive)
    values = {measure: F.col(measure).cast("double") for measure in measures}
    mean_exprs = (
        f"{measure}_sum_{span} / {span} AS {sma_column(measure, period)}"
        for period, span in spans.items()
        for measure in measures
    )
    sums_df = trailing_sums(rows, window, values, list(spans.values()))
    return sums_df.selectExpr(*rows.columns, *mean_exprs)


def batched_means(
    rows: DataFrame,
    window: WindowSpec,
    periods: Sequence[int] = PERIODS,
    measures: Sequence[str] = MEASURES,
    inclusive: bool = False,
) -> DataFrame:
    """Compute ``trailing_means`` vectorized over Arrow batches. Measures must be non-null.

    The same additions run in the same order, so the results are identical. This is cheaper when
    computing many means, but a downstream window needs another shuffle and sort. Each task holds
    one batch in memory, plus a lookback buffer of the preceding rows.
    """
    spans = _spans(periods, inclusive)
    max_span = max(spans.values())
    sma_fields = (
        StructField(sma_column(name, n), DoubleType())
        for n in spans
        for name in measures
    )
    schema = StructType([*rows.schema, *sma_fields])

    def add_means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.zeros((len(measures), max_span))
        for batch in batches:
            batch_values = [batch[measure].to_numpy() for measure in measures]
            values, row_numbers = (
                np.hstack([values[:, -max_span:], batch_values]),
                batch[_DEPTH].to_numpy(),
            )
            # Mask sums that extend into the previous window partition.
            means = (
                pa.array(total / span, mask=row_numbers < span)
                for span, totals in _last_sums(
                    values, list(spans.values()), len(batch)
                ).items()
                for total in totals
            )
            yield pa.record_batch(
                [*batch.drop_columns(_DEPTH).columns, *means], schema.names
            )

    # The window function leaves each window partition's rows contiguous and sorted.
    return rows.withColumn(_DEPTH, F.row_number().over(window)).mapInArrow(
        add_means, schema
    )


def _last_sums(
    values: np.ndarray, spans: Sequence[int], count: int
) -> dict[int, np.ndarray]:
    """Return the rolling sums ending at each of the last ``count`` columns, keyed by span."""
    widths = _partial_sum_widths(max(spans))
    sums = {1: values}

    def sum_segments(segments: Iterable[tuple[int, int]], length: int) -> np.ndarray:
        result = np.zeros((len(values), length))
        for width, offset in segments:
            result += sums[width][:, -offset - length : -offset or None]
        return result

    with np.errstate(invalid="ignore", over="ignore"):
        for prev_width, width in pairwise(widths):
            segments = list(_pieces(width, [prev_width]))
            # Match the summation order of a Spark window frame: oldest row first.
            sums[width] = sum_segments(
                segments[::-1] if prev_width == 1 else segments,
                len(values.T) - width + 1,
            )
        return {span: sum_segments(_pieces(span, widths), count) for span in spans}


def _spans(periods: Sequence[int], inclusive: bool) -> dict[int, int]:
    if not periods or min(periods) < 1:
        raise ValueError(f"periods must be positive, got {periods!r}")
    return {period: period + 1 if inclusive else period for period in periods}


def _partial_sum_widths(max_span: int) -> list[int]:
    """Return the width in rows of each partial-sum level. Each level builds on the previous one."""
    widths = [1]
    while (
        next_width := max(_FRAME_ROWS, widths[-1] * _WIDTH_GROWTH_FACTOR)
    ) <= max_span:
        widths.append(next_width)
    return widths


def _pieces(span: int, widths: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Split a span into the fewest partial-sum segments, yielding ``(width, offset)`` for each."""
    offset = 0
    for width in sorted(widths, reverse=True):
        while offset + width <= span:
            yield width, offset
            offset += width


def _partial_sum_column(width: int, offset: int) -> str:
    return f"_sums_{width}_back_{offset}"
