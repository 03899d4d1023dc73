"""Builders for small test corpora. All words, texts and sources are synthetic."""

from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.made_up import frame

DOCS_SCHEMA = "doc_id BIGINT, text STRING"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id key row size score count bucket original segment place host paths lot queue weight label "
    "features probability lines digest vector quality found start _range _salt"
).split()


def random_words(
    rng: Random, count: int, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(count)]


def random_prose(rng: Random, count: int, **kwargs) -> str:
    """Generate 12-word sentences of random words interspersed with short stop words."""
    base_words = random_words(rng, count, **kwargs)
    words = [
        rng.choice(("a", "de", "in")) if n % 3 == 1 else w
        for n, w in enumerate(base_words)
    ]
    return " ".join(
        " ".join(words[n : n + 12]).capitalize() + "." for n in range(0, count, 12)
    )


def text_frame(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return frame(spark, enumerate(texts), DOCS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    }
    return df.withColumns({**extra_columns, "a.map": F.create_map(F.lit(1), F.lit(2))})


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its component by propagating labels until convergence."""
    labels, edges = {node: node for node in ids}, list(edges)
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
