"""Helpers for managing the shared working directory and running Spark jobs."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, reduce
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from marketbars.sources import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
GROUP_ROWS_SETTING = "spark.marketbars.maxGroupRows"
SYMBOL_BUCKETS_SETTING = "spark.marketbars.symbolBuckets"

# More than a century of daily bars for one stock.
DEFAULT_GROUP_ROWS = 50_000
DEFAULT_SYMBOL_BUCKETS = 8
_MIN_TASK_ROWS = 5_000
_MAX_TASK_ROWS = 500_000

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def group_row_limit(spark: SparkSession) -> int:
    """Return the maximum rows per stock or join key in one task; larger groups are split."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def symbol_buckets(spark: SparkSession) -> dict[str, str]:
    """Return the spec for hash-partitioning a new table by symbol.

    The bucket count should be a power of two. Shuffles by symbol use the same hash, so each task
    then writes to few buckets and produces few files.
    """
    num_buckets = int(
        spark.conf.get(SYMBOL_BUCKETS_SETTING, str(DEFAULT_SYMBOL_BUCKETS))
    )
    return {"stocks": f"nvl2(symbol, pmod(hash(symbol), {num_buckets}), NULL)"}


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already configured on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    configured_dir = configured_dir or spark.sparkContext.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_folder()


@cache
def _local_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="marketbars-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the active scratch directory, or else the shared directory."""
    return (
        f"{_scratch_folder.get() or shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store intermediate results in a new scratch directory that is deleted on exit."""
    scratch_dir = new_folder(spark, "scratch")
    file_system, hadoop_path = folders.resolve(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    token = _scratch_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, unless already materialized.

    This truncates the lineage in a way that survives executor loss. Unlike an RDD checkpoint,
    it preserves column pruning and gives the planner accurate size statistics.
    """
    if rows in _materialized_paths:
        return rows
    staging_dir = new_folder(rows.sparkSession, "stage")
    rows.write.parquet(staging_dir)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)
    _materialized_paths[materialized_df] = staging_dir
    return materialized_df


def materialized_bytes(rows: DataFrame) -> int:
    """Return the total file size in bytes of a DataFrame returned by ``materialize``."""
    return folders.size_in_bytes(rows.sparkSession, _materialized_paths[rows])


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_if_small(rows: DataFrame, num_batches: int = 1) -> DataFrame:
    """Repartition a small scan across all cores before costly parsing; leave large scans as is.

    ``num_batches`` is the number of sequential batches in which the rows will be processed.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if 2 * rows.rdd.getNumPartitions() <= cores * num_batches
        else rows
    )


def choose_partition_count(spark: SparkSession, num_rows: int) -> int:
    """Return a power-of-two partition count that balances core usage against rows per task."""
    parallelism = min(num_rows // _MIN_TASK_ROWS, spark.sparkContext.defaultParallelism)
    return 1 << (max(parallelism, num_rows // _MAX_TASK_ROWS, 1) - 1).bit_length()


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema, in a form the optimizer knows is empty."""
    columns_expr = f"inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>))"
    return spark.range(0).selectExpr(columns_expr).filter("false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run a few independent actions concurrently, so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(len(actions)) as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
