"""Trend types: k-means clusters of month-end stock prices relative to their moving averages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.models.features import TREND_FEATURES, all_finite_sql
from marketbars.operators.cleaning import stock_history_window
from marketbars.operators.numbering import number_rows
from marketbars.runtime import scratch_space
from marketbars.schema import PERIODS, sma_column
from marketbars.sources.tables import ParquetTable

# Training has converged when at most this fraction of rows would be reassigned.
CONVERGENCE_TOLERANCE = 0.01

Centroids = Sequence[Sequence[float]]


def month_ends(daily_df: DataFrame) -> DataFrame:
    """Return the last row of each calendar month for each stock."""
    month = F.trunc("trade_date", "month")
    has_next_in_month = F.lead(month).over(stock_history_window()).eqNullSafe(month)
    return (
        daily_df.withColumn("goes_on", has_next_in_month)
        .filter("NOT goes_on")
        .drop("goes_on")
    )


class TrendTypes:
    """K-means model over the trend features, with ``k`` centroids stored in the table at ``path``.

    Centroids are initialized from equal-sized bins of the longest-period trend instead of random
    seeds. The clusters are therefore independent of partitioning, and the fit is never worse than
    that initial binning.
    """

    def __init__(self, spark: SparkSession, path: str, k: int = 5):
        self.spark = spark
        self.k = k
        self.table = ParquetTable(spark, path, "cluster INT, centre ARRAY<DOUBLE>")

    def train(self, features_df: DataFrame) -> None:
        """Fit the centroids on the output of ``trend_features`` and save them."""
        with scratch_space(self.spark):
            valid_df = features_df.filter(all_finite_sql(TREND_FEATURES)).select(
                *TREND_FEATURES
            )
            centroids = self._settle(
                number_rows(valid_df, TREND_FEATURES[::-1], "place", start=0)
            )
        query = (
            f"SELECT posexplode({_centroids_to_sql(centroids)}) AS (cluster, centre)"
        )
        self.table.replace(self.spark.sql(query))

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return each row's price-to-SMA ratios and the ``cluster`` of its nearest centroid."""
        centroids = [row.centre for row in sorted(self.table.read().collect())]
        ratios = (
            F.expr(f"price / {sma_column('price', n)} AS ratio_{n}") for n in PERIODS
        )
        return features_df.select(
            "symbol", "trade_date", *ratios, _nearest(centroids).alias("cluster")
        )

    def _settle(self, features_df: DataFrame) -> Centroids:
        """Run Lloyd's algorithm, updating centroids and counting reassignments in the same pass."""
        n_points = features_df.count()
        centroid_agg = F.array(*(F.avg(name) for name in TREND_FEATURES)).alias(
            "centre"
        )
        initial_bin = F.expr(f"place * {self.k} DIV {max(n_points, 1)}")
        centroids = [
            row.centre
            for row in sorted(
                features_df.groupBy(initial_bin).agg(centroid_agg).collect()
            )
        ]
        previous = None
        while True:
            cluster = _nearest(centroids)
            reassigned_agg = F.count_if(cluster != _nearest(previous or [])).alias(
                "moved"
            )
            clusters = (
                features_df.groupBy(cluster.alias("cluster"))
                .agg(centroid_agg, reassigned_agg)
                .collect()
            )
            n_reassigned = sum(row.moved for row in clusters)
            if (
                previous is not None
                and n_reassigned <= CONVERGENCE_TOLERANCE * n_points
            ):
                return previous
            updated = {row.cluster: row.centre for row in clusters}
            previous, centroids = centroids, [
                updated.get(i, old) for i, old in enumerate(centroids)
            ]


def _nearest(centroids: Centroids) -> Column:
    distances = ", ".join(
        " + ".join(
            f"pow({name} - ({value!r}D), 2)"
            for name, value in zip(TREND_FEATURES, centroid)
        )
        for centroid in centroids
    )
    distances = f"CAST(array({distances}) AS ARRAY<DOUBLE>)"
    return F.expr(
        f"CAST(array_position({distances}, array_min({distances})) - 1 AS INT)"
    )


def _centroids_to_sql(centroids: Centroids) -> str:
    arrays_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for centroid in centroids
    )
    return f"CAST(array({arrays_sql}) AS ARRAY<ARRAY<DOUBLE>>)"
