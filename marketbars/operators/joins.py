"""Skew-aware joins between a large DataFrame and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.runtime import group_row_limit, materialize, materialized_bytes

MAX_BROADCAST_BYTES = 8 << 20
# Parquet can compress millions of repetitive rows into a few bytes, so cap the row count too.
MAX_BROADCAST_ROWS = 500_000
MAX_SALTED_KEYS = 10_000
MAX_SALTS = 10_000


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key, using an inner, left, semi or anti join.

    The lookup is materialized to measure its size and broadcast if it is small enough. Otherwise
    the most skewed keys are salted in proportion to their row counts, and only those keys are
    replicated. The salt is a hash of the row, so partitioning is deterministic across task retries.
    """
    keys = list(keys)
    lookup = materialize(lookup)
    if _is_broadcastable(lookup, max_broadcast_bytes):
        return df.join(F.broadcast(lookup), keys, how)
    return _salted_join(df, lookup, keys, how, df.groupBy(*keys).agg(_salt_count(df)))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], having: str = "true", **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only the groups that satisfy ``having``.

    Unlike a window, this never sends a large group to a single task. It uses the same join
    strategy as ``join_lookup``, but detects skewed keys in the aggregation pass. Rows with a null
    key belong to no group and are dropped.
    """
    keys = list(keys)
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    groups = df.groupBy(*keys).agg(*agg_exprs, _salt_count(df))
    # Rows of a skewed group that fails the filter still reach the join, so keep its salt count.
    groups = materialize(groups.filter(f"({having}) OR _salts > 1"))
    lookup = groups.filter(having).drop("_salts")
    if _is_broadcastable(groups, MAX_BROADCAST_BYTES):
        return df.join(F.broadcast(lookup), keys)
    return _salted_join(df, lookup, keys, "inner", groups.select(*keys, "_salts"))


def exclude_keys(df: DataFrame, key: Column, excluded: DataFrame) -> DataFrame:
    """Anti-join ``df`` to the single-column ``excluded`` on ``key``, which should be nearly unique.

    The schema of ``df`` is preserved. It is shuffled only if the excluded keys are too large to
    broadcast.
    """
    excluded = materialize(excluded)
    keys = excluded.toDF("key")
    keys = (
        F.broadcast(keys) if _is_broadcastable(excluded, MAX_BROADCAST_BYTES) else keys
    )
    packed = df.select(key.alias("key"), F.struct("*").alias("row"))
    return packed.join(keys, "key", "anti").select("row.*")


def _is_broadcastable(materialized: DataFrame, max_bytes: int) -> bool:
    return (
        materialized_bytes(materialized) <= max_bytes
        and materialized.count() <= MAX_BROADCAST_ROWS
    )


def _salt_count(df: DataFrame) -> Column:
    n_salts = F.ceil(F.count("*") / group_row_limit(df.sparkSession))
    return F.least(n_salts, F.lit(MAX_SALTS)).alias("_salts")


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str, salt_counts: DataFrame
) -> DataFrame:
    """Run a shuffle join that spreads each key over its ``_salts`` buckets from ``salt_counts``."""
    top_keys = (
        salt_counts.filter("_salts > 1")
        .orderBy(F.desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )
    hot_keys = F.broadcast(materialize(top_keys))
    n_salts = F.coalesce("_salts", F.lit(1))
    row_hash = F.xxhash64(*df.columns)
    # Null keys never match, so those rows can go to any partition.
    has_key = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    row_salt = F.when(has_key, F.pmod(row_hash, n_salts)).otherwise(row_hash)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    salted = (
        df.join(hot_keys, keys, "left").withColumn("_salt", row_salt).drop("_salts")
    )
    replicated = (
        lookup.join(hot_keys, keys, "left")
        .withColumn("_salt", all_salts)
        .drop("_salts")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
