"""Sigma-clipped yearly means: outliers are removed iteratively until none remain."""

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.numbers import RELATIVE_TOLERANCE, is_finite
from marketbars.operators.cleaning import clean_bars
from marketbars.operators.joins import join_lookup
from marketbars.operators.series import split_by_length
from marketbars.runtime import materialize, union_all

CLIP_SIGMA = 3

_GROUP_KEY = ("symbol", "year", "measure")
_RESULT_FIELDS = "n_values BIGINT, n_kept BIGINT, clipped_mean DOUBLE, n_rounds INT"


def compute_clipped_means(df: DataFrame) -> DataFrame:
    """Compute the clipped mean close and volume per stock and year over distinct complete bars.

    Short histories are clipped in memory, one stock and year at a time. Long histories are never
    collected into a single task: each iteration runs as a separate aggregation.
    """
    short_df, long_df, *_ = split_by_length(df, clean_bars)
    branches = ((short_df, _clip_in_memory), (long_df, _clip_iteratively))
    return union_all(
        clip(_unpivot_measures(bars_df))
        for bars_df, clip in branches
        if bars_df is not None
    )


def _unpivot_measures(bars_df: DataFrame) -> DataFrame:
    return bars_df.selectExpr(
        "symbol",
        "year(trade_date) AS year",
        "stack(2, 'close', close, 'volume', CAST(volume AS DOUBLE)) AS (measure, value)",
    ).where(is_finite(F.col("value")))


def _clip_in_memory(values: DataFrame) -> DataFrame:
    @F.pandas_udf(_RESULT_FIELDS)
    def clip_groups(groups: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_sigma_clip(group) for group in groups])

    groups_df = values.groupBy(*_GROUP_KEY).agg(F.collect_list("value").alias("values"))
    return groups_df.select(*_GROUP_KEY, clip_groups("values").alias("result")).select(
        *_GROUP_KEY, "result.*"
    )


def _sigma_clip(values: np.ndarray) -> tuple[int, int, float, int]:
    inliers = values
    for n_rounds in count():
        mean = inliers.mean()
        is_outlier = np.abs(
            inliers - mean
        ) > CLIP_SIGMA * inliers.std() + RELATIVE_TOLERANCE * abs(mean)
        if not is_outlier.any():
            return len(values), len(inliers), mean, n_rounds
        inliers = inliers[~is_outlier]


def _clip_iteratively(values: DataFrame) -> DataFrame:
    """Clip by repeated aggregation. Inliers form an interval, so one row per group defines them."""
    values = materialize(values)
    value = F.col("value")
    mean = F.col("clipped_mean")
    radius = F.col("radius")
    tolerance = RELATIVE_TOLERANCE * F.abs(F.avg(value))
    aggregates = (
        F.count("*").alias("n_kept"),
        F.avg(value).alias("clipped_mean"),
        (CLIP_SIGMA * F.stddev_pop(value) + tolerance).alias("radius"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
    )
    has_converged = (
        F.greatest(F.col("highest") - mean, mean - F.col("lowest")) <= radius
    )
    is_inlier = value.between(F.col("lowest"), F.col("highest")) & (
        F.abs(value - mean) <= radius
    )

    iteration_stats, inliers_df = [], values
    while True:
        stats_df = materialize(inliers_df.groupBy(*_GROUP_KEY).agg(*aggregates))
        iteration_stats.append(stats_df)
        unconverged_df = stats_df.where(~has_converged)
        if unconverged_df.isEmpty():
            break
        inliers_df = join_lookup(values, unconverged_df, _GROUP_KEY).where(is_inlier)
    return (
        union_all(iteration_stats)
        .groupBy(*_GROUP_KEY)
        .agg(
            F.max("n_kept").alias("n_values"),
            F.min("n_kept").alias("n_kept"),
            F.min_by("clipped_mean", "n_kept").alias("clipped_mean"),
            (F.count("*") - 1).cast("int").alias("n_rounds"),
        )
    )
