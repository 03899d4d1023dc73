"""Least squares regression as column expressions, for fitting many small models at once.

Fits are computed from the *moments* (sufficient statistics) of the examples: the sums of all
pairwise products of the constant 1, the features and the target. Moments are ordinary aggregates
and are additive across partitions, periods and streaming batches. Each row of moments yields one
model, an array of ``coefficients`` with the intercept first.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A feature is redundant if the preceding ones leave less than this fraction of its sum of squares
# unexplained, or if its residual variance is within rounding error.
_COLLINEARITY_TOLERANCE = 1e-12
_VARIANCE_TOLERANCE = 1e-24


@dataclass(frozen=True)
class LeastSquares:
    """Linear regression of the ``target`` column on the ``features`` columns, with an intercept."""

    features: Sequence[str]
    target: str

    @property
    def moment_columns(self) -> list[str]:
        """The moment column names. A model on a subset of the features uses a subset of these."""
        return [
            _moment_column_name(*pair)
            for pair in combinations_with_replacement(self._terms, 2)
        ]

    @property
    def count_column(self) -> str:
        """The name of the moment column that holds the example count."""
        return _moment_column_name("1", "1")

    def moments(self, weight: str = "1D") -> list[Column]:
        """Build aggregate expressions for the weighted moments of rows with a non-null target."""
        return [
            F.expr(
                f"sum(IF({self.target} IS NULL, 0D, {weight} * {a} * {b})) AS {_moment_column_name(a, b)}"
            )
            for a, b in combinations_with_replacement(self._terms, 2)
        ]

    def solve(self, moments: DataFrame) -> DataFrame:
        """Add ``coefficients`` and ``is_unique``. Redundant features get a zero coefficient.

        Uses Gaussian elimination on the normal equations, with one projection per step.
        """
        terms, last = self._terms, len(self._terms) - 1
        matrix = {
            (i, j): _moment_column_name(terms[i], terms[j])
            for j in range(last + 1)
            for i in range(j + 1)
        }
        df = moments
        for p in range(last):
            tolerance = f"{_COLLINEARITY_TOLERANCE}D * {_moment_column_name(terms[p], terms[p])}"
            tolerance += f" + {_VARIANCE_TOLERANCE}D * {self.count_column}"
            is_independent = (
                f"{self.count_column} > {p} AND {matrix[p, p]} > {tolerance}"
            )
            scale = f"IF({is_independent}, 1 / {matrix[p, p]}, 0D)"
            reduced = {
                (
                    i,
                    j,
                ): f"{matrix[i, j]} - {matrix[p, i]} * {matrix[p, j]} * {scale} AS _cell_{p}_{i}_{j}"
                for i in range(p + 1, last)
                for j in range(i, last + 1)
            }
            df = df.selectExpr("*", f"{scale} AS _scale_{p}", *reduced.values())
            matrix |= {(i, j): f"_cell_{p}_{i}_{j}" for i, j in reduced}
        for p in reversed(range(last)):
            solved_terms = "".join(
                f" - {matrix[p, j]} * _weight_{j}" for j in range(p + 1, last)
            )
            df = df.selectExpr(
                "*", f"({matrix[p, last]}{solved_terms}) * _scale_{p} AS _weight_{p}"
            )
        return df.selectExpr(
            *moments.columns,
            f"array({', '.join(f'_weight_{p}' for p in range(last))}) AS coefficients",
            f"{' AND '.join(f'_scale_{p} > 0' for p in range(last))} AS is_unique",
        )

    def solve_if_unique(self, moments: DataFrame) -> DataFrame:
        """Add ``coefficients``, which are null where the solution is not unique."""
        coefficients = F.when(F.col("is_unique"), F.col("coefficients"))
        return (
            self.solve(moments)
            .withColumn("coefficients", coefficients)
            .drop("is_unique")
        )

    def root_mean_squared_error(self) -> Column:
        """Compute the RMSE of a row's ``coefficients`` on the examples its moments summarize."""
        terms = self._terms
        weights = [*(f"coefficients[{n}]" for n in range(len(terms) - 1)), "-1"]
        sum_squared_errors = " + ".join(
            f"{1 if i == j else 2} * {weights[i]} * {weights[j]} * {_moment_column_name(terms[i], terms[j])}"
            for i, j in combinations_with_replacement(range(len(terms)), 2)
        )
        return F.expr(f"sqrt(abs({sum_squared_errors}) / {self.count_column})")

    @property
    def _terms(self) -> list[str]:
        return ["1", *self.features, self.target]


def prediction(features: Sequence[str]) -> Column:
    """Compute the linear prediction from a row's ``coefficients`` and features."""
    products = (f" + coefficients[{n}] * {name}" for n, name in enumerate(features, 1))
    return F.expr("coefficients[0]" + "".join(products))


def _moment_column_name(left: str, right: str) -> str:
    return f"sum_{left}_x_{right}"
