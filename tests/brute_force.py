"""Plain Python reference implementations of the inputs to queries with no SQL equivalent."""

import math
from datetime import date
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq


class TrendDay(NamedTuple):
    symbol: str
    trade_date: date
    price: float
    ratios: np.ndarray

    @property
    def features(self) -> np.ndarray:
        return np.log(self.ratios)


def with_intercept(features) -> np.ndarray:
    return np.insert(np.array(features, float), 0, 1.0, axis=-1)


def least_squares(features, targets) -> np.ndarray | None:
    design_matrix = with_intercept(features)
    coefficients, _, rank, _ = np.linalg.lstsq(design_matrix, np.array(targets))
    return coefficients if rank == design_matrix.shape[1] else None


def similar_pairs(vectors: dict[tuple[int, str], np.ndarray]) -> list[tuple]:
    return [
        (year, a, b, cosine)
        for (year, a), (other_year, b) in combinations(sorted(vectors), 2)
        if year == other_year and (cosine := vectors[year, a] @ vectors[year, b]) >= 0.9
    ]


def similarity_clusters(vectors: dict[tuple[int, str], np.ndarray]) -> list[tuple]:
    clusters = {(year, symbol): {symbol} for year, symbol in vectors}
    for year, a, b, _ in similar_pairs(vectors):
        if b not in clusters[year, a]:
            merged = clusters[year, a] | clusters[year, b]
            clusters.update({(year, symbol): merged for symbol in merged})
    return [
        (year, symbol, min(cluster), len(cluster))
        for (year, symbol), cluster in clusters.items()
    ]


def calendar_periods(day: date) -> list[tuple]:
    """Return the yearly, quarterly, monthly and weekly report keys for a date."""
    keys = (day.year, (day.month + 2) // 3, day.month, int(day.strftime("%U")))
    levels = ("YEARLY", "QUARTERLY", "MONTHLY", "WEEKLY")
    return [(level, *keys[:n], *[None] * (4 - n)) for n, level in enumerate(levels, 1)]
