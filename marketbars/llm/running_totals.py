"""Global running totals, computed without shuffling the table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.runtime import materialize


def with_exclusive_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add a column per named amount, holding its sum over all preceding rows in ``order_by``.

    The rows are range-partitioned and materialized so the partition boundaries stay fixed. Each
    total is the prefix sum within the row's partition plus the sum of all preceding partitions.
    Those sums take one row per partition, small enough for an unpartitioned window and a broadcast.
    """
    partitioned = df.repartitionByRange(*order_by)
    tagged = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    preceding = (Window.unboundedPreceding, -1)
    global_window = Window.orderBy("_range").rowsBetween(*preceding)
    partition_window = (
        Window.partitionBy("_range").orderBy(*order_by).rowsBetween(*preceding)
    )

    sums = tagged.groupBy("_range").agg(
        *(F.sum(col).alias(name) for name, col in amounts.items())
    )
    offsets = F.struct(
        *(F.zeroifnull(F.sum(name).over(global_window)).alias(name) for name in amounts)
    )
    joined = tagged.join(
        F.broadcast(sums.select("_range", offsets.alias("_start"))), "_range"
    )
    totals = {
        name: F.col("_start")[name] + F.zeroifnull(F.sum(amount).over(partition_window))
        for name, amount in amounts.items()
    }
    return joined.withColumns(totals).drop("_range", "_start")
