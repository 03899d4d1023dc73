"""Consecutive global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.runtime import materialize
from marketbars.schema import BAR_FIELDS

RANGE_COLUMN = "_range"


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    name: str,
    start: int = 1,
    ranges: int | None = None,
) -> DataFrame:
    """Add each row's global position by ``order_by`` as ``name``, plus its range partition ID.

    The rows are range-partitioned, sorted and materialized so that partition boundaries stay
    fixed. A position is the row's index within its partition plus the size of all preceding
    partitions; only one summary row per partition is collected to the driver.
    """
    partitioned = (
        df.repartitionByRange(ranges, *order_by)
        if ranges
        else df.repartitionByRange(*order_by)
    )
    id_columns = {
        RANGE_COLUMN: F.spark_partition_id(),
        name: F.monotonically_increasing_id(),
    }
    indexed = materialize(
        partitioned.sortWithinPartitions(*order_by).withColumns(id_columns)
    )
    summaries = sorted(
        indexed.groupBy(RANGE_COLUMN).agg(F.min(name), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in summaries), initial=start)
    offsets = {
        range_id: first - min_id
        for (range_id, min_id, _), first in zip(summaries, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(n, 0)}L" for n in range(max(offsets, default=0) + 1)
    )
    return indexed.withColumn(
        name, F.col(name) + F.expr(f"array({offsets_sql})[{RANGE_COLUMN}]")
    )


def assign_ids(bars: DataFrame, start: int = 1) -> DataFrame:
    """Assign distinct bars a deterministic, consecutive ``id`` by stock, date and measures."""
    return number_rows(bars, BAR_FIELDS, "id", start).select("id", *bars.columns)
