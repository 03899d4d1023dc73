"""Anomaly scoring for bad prints: complete bars that are outliers among their neighbours.

Each measure is compared, in log space, with its mean over the preceding bars and its mean over the
following bars. A value deviates only if it differs from both in the same direction. This avoids
flagging splits, real jumps and the valid bar after a bad print, which all match the following bars.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from marketbars.functions.numbers import is_finite
from marketbars.operators.quality import has_invalid_range
from marketbars.operators.series import Series
from marketbars.schema import MEASURES, PRICES
from marketbars.sources.tables import ParquetTable

NEIGHBOURS = 20
# The deviation at this quantile defines the normal scale and corresponds to a score of 1.
SCALE_QUANTILE = 0.95
ANOMALY_THRESHOLD = 10.0

# Lower bound on the scale, so that a flat market does not make every move an anomaly.
_MIN_SCALE = 0.01


def with_deviations(series: Series) -> DataFrame:
    """Add ``<measure>_deviation``, which is null for invalid values or bars with no neighbours."""
    values = {name: F.col(name) for name in PRICES} | {"volume": F.col("volume") + 1.0}
    logs = {
        f"log_{name}": F.when(is_finite(value), F.log(value))
        for name, value in values.items()
    }

    def add_deviations(df: DataFrame, window: WindowSpec) -> DataFrame:
        # Log values are small, so deriving window sums from running totals is numerically safe.
        earlier, later = (
            _window_totals(logs, window.rowsBetween(Window.unboundedPreceding, end))
            for end in (-NEIGHBOURS - 1, NEIGHBOURS)
        )
        current = _window_totals(logs, window.rowsBetween(Window.unboundedPreceding, 0))
        totals = {"earlier": earlier, "now": current, "later": later}
        with_totals = df.withColumns(logs).withColumns(totals)
        return with_totals.select(*df.columns, *map(_deviation, MEASURES))

    return series.slide(add_deviations, before=NEIGHBOURS, after=NEIGHBOURS).rows()


class BadPrintModel:
    """Anomaly model that stores each measure's normal deviation scale in the table at ``path``.

    The scales are quantiles, so they are robust to bad prints in the training data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = ParquetTable(
            spark, path, ", ".join(f"{name} DOUBLE" for name in MEASURES)
        )

    def train(self, bars: DataFrame) -> None:
        """Fit and save the scales from the output of ``with_deviations``."""

        def estimate_scale(name: str) -> Column:
            quantile = F.percentile_approx(f"{name}_deviation", SCALE_QUANTILE, 1_000)
            return F.greatest(quantile, F.lit(_MIN_SCALE)).alias(name)

        self.table.replace(bars.agg(*map(estimate_scale, MEASURES)))

    def score(self, bars: DataFrame) -> DataFrame:
        """Compute each bar's ``score``: its largest deviation relative to the measure's scale.

        Bars with an invalid value or range get an added penalty of ``ANOMALY_THRESHOLD``. An
        anomaly's ``reason`` is, in order of precedence, ``impossible_value``, the name of the
        outlying measure, or ``impossible_range``.
        """
        scales = self.table.read().first()
        if scales is None:
            raise ValueError(f"there is no trained model at {self.table.path}")
        measure_scores = (
            F.expr(
                f"struct({name}_deviation / {scales[name]!r}D AS score, '{name}' AS measure)"
            )
            for name in MEASURES
        )
        has_valid_prices = (F.least(*PRICES) > 0) & is_finite(F.greatest(*PRICES))
        has_invalid_value = ~has_valid_prices | (F.col("volume") < 0)
        penalty = F.when(
            has_invalid_value | has_invalid_range(), ANOMALY_THRESHOLD
        ).otherwise(0.0)
        reason = (
            F.when(has_invalid_value, "impossible_value")
            .when(F.col("worst.score") >= ANOMALY_THRESHOLD, F.col("worst.measure"))
            .when(has_invalid_range(), "impossible_range")
        )
        output_columns = {
            "score": F.zeroifnull("worst.score") + penalty,
            "is_anomaly": reason.isNotNull(),
            "reason": reason,
        }
        scored = bars.withColumn("worst", F.greatest(*measure_scores)).withColumns(
            output_columns
        )
        return scored.drop("worst", *(f"{name}_deviation" for name in MEASURES))


def _window_totals(names: Iterable[str], frame: WindowSpec) -> Column:
    sums = (
        F.zeroifnull(F.sum(name).over(frame)).alias(f"sum_{name}") for name in names
    )
    return F.struct(
        *sums, *(F.count(name).over(frame).alias(f"n_{name}") for name in names)
    )


def _deviation(measure: str) -> Column:
    log = f"log_{measure}"
    mean_before = (
        f"now.sum_{log} - earlier.sum_{log} - {log}, now.n_{log} - earlier.n_{log} - 1"
    )
    mean_after = f"later.sum_{log} - now.sum_{log}, later.n_{log} - now.n_{log}"
    residuals = [
        F.expr(f"{log} - try_divide({mean})") for mean in (mean_before, mean_after)
    ]
    deviation = F.greatest(F.least(*residuals), -F.greatest(*residuals))
    return F.when(deviation < 0, 0.0).otherwise(deviation).alias(f"{measure}_deviation")
