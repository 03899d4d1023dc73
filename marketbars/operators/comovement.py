"""Stocks whose daily returns point the same way in a year, measured by their cosine.

The caller chooses the method, and it is the same at every size. An exact search takes each year as
one bucket. An approximate one lets random hyperplanes sort the stocks into buckets, several times
over, so that similar stocks almost surely share one (Charikar, "Similarity Estimation Techniques
from Rounding Algorithms", 2002). Buckets are cut into tiles of bounded size, and a tile's true
cosines are matrix products of small blocks. Only the pairs that qualify leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions import vectors
from marketbars.operators.cleaning import daily_prices, stock_history_window
from marketbars.operators.components import find_connected_components
from marketbars.operators.joins import join_lookup
from marketbars.runtime import materialize

MIN_RETURNS = 100
MIN_SIMILARITY = 0.9

_STOCK_KEY = ["year", "symbol"]
_BUCKET_KEY = ["year", "band", "bucket"]
_SIGNATURE_BITS_RANGE = range(4, 31)


@dataclass(frozen=True)
class SearchConfig:
    """How hard to look: ``miss_rate`` bounds the chance of missing a pair at the ``threshold``.

    More similar pairs are missed far less often, and a rate of 0 compares every pair of a year.
    A task holds about twice ``chunk_size`` stocks.
    """

    miss_rate: float
    threshold: float = MIN_SIMILARITY
    chunk_size: int = 2_000

    def bands(self, bits: int) -> int:
        """How many independent bucketings by this many hyperplanes keep to the miss rate."""
        together = (1 - math.acos(self.threshold) / math.pi) ** bits
        return (
            1
            if together == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-together))
        )

    def cheapest_bits(self, n_stocks: int) -> int:
        """Shipping a stock to a tile is taken to cost as much as comparing it with half a chunk."""

        def cost(bits: int) -> float:
            size = n_stocks / 2**bits
            return self.bands(bits) * (
                math.ceil(size / self.chunk_size) * self.chunk_size + size
            )

        return min(_SIGNATURE_BITS_RANGE, key=cost) if self.miss_rate else 0


HIGH_RECALL_SEARCH = SearchConfig(miss_rate=0.001)
EXACT_SEARCH = SearchConfig(miss_rate=0, chunk_size=10_000)


def build_return_vectors(
    stored: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Per year and stock with enough log returns: their ``days`` and ``moves``, of length 1."""
    previous = F.lag("price").over(stock_history_window())
    returns = daily_prices(stored).select(
        "symbol",
        F.year("trade_date").alias("year"),
        F.dayofyear("trade_date").cast("smallint").alias("day"),
        F.log(F.col("price") / previous).alias("move"),
    )
    return (
        returns.where("move IS NOT NULL")
        .groupBy(*_STOCK_KEY)
        .agg(
            F.expr("collect_list(struct(day, move)) AS r"),
            F.expr("sqrt(sum(move * move)) AS norm"),
        )
        .where(f"size(r) >= {min_returns} AND norm > 0")
        .selectExpr(
            *_STOCK_KEY,
            "r.day AS days",
            "transform(r.move, move -> move / norm) AS moves",
        )
    )


def find_similar_stock_pairs(
    stocks: DataFrame, search: SearchConfig = HIGH_RECALL_SEARCH
) -> DataFrame:
    """The pairs of ``return_vectors`` that reach the threshold, once each, with their cosine."""
    stocks = _with_signatures(materialize(stocks), search)
    members = _explode_buckets(stocks).withColumn("is_core", F.lit(False))

    def compare(tile: Iterable[pa.RecordBatch], band: int) -> Iterable[pa.RecordBatch]:
        return vectors.find_similar_pairs(tile, search.threshold, band)

    schema = "year INT, symbol_a STRING, symbol_b STRING, similarity DOUBLE"
    return _apply_per_tile(_assign_tiles(members, search), stocks, compare, schema)


def find_comovement_groups(
    stocks: DataFrame, search: SearchConfig = EXACT_SEARCH
) -> DataFrame:
    """Per year and stock, the group it reaches through chains of pairs at or above the threshold.

    A tile gives one link per stock, however many pairs it holds. Chunks are first compared only
    with themselves. That already joins a crowd of alike stocks into the core of its bucket, whose
    members then need no further comparison with each other.
    """
    stocks = _with_signatures(materialize(stocks), search)
    members = _explode_buckets(stocks)

    def links(tiles: DataFrame) -> DataFrame:
        def compare(
            tile: Iterable[pa.RecordBatch], band: int
        ) -> Iterable[pa.RecordBatch]:
            return [vectors.find_spanning_edges(tile, search.threshold)]

        schema = "year INT, node STRING, root STRING"
        return _apply_per_tile(tiles, stocks.drop("signature"), compare, schema)

    chunks = _assign_chunks(members.withColumn("is_core", F.lit(False)), search)
    roots = find_connected_components(
        links(chunks.withColumn("partner", F.col("chunk"))), ["year"]
    )
    crowded = chunks.where("n_chunks > 1").select(*members.columns)
    if not crowded.isEmpty():
        more = links(
            _assign_tiles(
                _flag_largest_groups(_with_group_symbol(crowded, roots)), search
            )
        )
        roots = find_connected_components(roots.unionByName(more), ["year"])
    labelled = _with_group_symbol(stocks.select(*_STOCK_KEY), roots)
    sizes = labelled.groupBy("year", "group_symbol").agg(
        F.count("*").alias("group_size")
    )
    sized = join_lookup(labelled, sizes, ["year", "group_symbol"])
    return sized.select(*_STOCK_KEY, "group_symbol", "group_size")


def _with_signatures(stocks: DataFrame, search: SearchConfig) -> DataFrame:
    """Add the ``signature``: the stock's bucket in each band."""
    (n_stocks,) = stocks.groupBy("year").count().agg(F.max("count")).first()
    bits = search.cheapest_bits(n_stocks or 0)
    if not bits:
        return stocks.withColumn("signature", F.array(F.lit(0)))
    bands = search.bands(bits)

    @F.pandas_udf("ARRAY<INT>")
    def signature(days: pd.Series, moves: pd.Series) -> pd.Series:
        matrix = vectors.to_dense_matrix(pa.array(days), pa.array(moves))
        return pd.Series(list(vectors.compute_lsh_signatures(matrix, bits, bands)))

    return materialize(stocks.withColumn("signature", signature("days", "moves")))


def _explode_buckets(stocks: DataFrame) -> DataFrame:
    return stocks.select(*_STOCK_KEY, F.posexplode("signature").alias("band", "bucket"))


def _assign_chunks(members: DataFrame, search: SearchConfig) -> DataFrame:
    """Deal a bucket's members into ``n_chunks``; the core's come after the first ``n_open``."""
    n_open, n_core = (
        f"ceil(count_if({test}) / {search.chunk_size})"
        for test in ("NOT is_core", "is_core")
    )
    layout = members.groupBy(*_BUCKET_KEY).agg(
        F.expr(f"{n_open} AS n_open"), F.expr(f"{n_open} + {n_core} AS n_chunks")
    )
    lot = "xxhash64(symbol, band)"
    chunk = f"IF(is_core, n_open + pmod({lot}, n_chunks - n_open), pmod({lot}, n_open)) AS chunk"
    return join_lookup(members, layout, _BUCKET_KEY).selectExpr("*", chunk)


def _assign_tiles(members: DataFrame, search: SearchConfig) -> DataFrame:
    """Repeat each member for every ``partner`` chunk that it has to be compared with."""
    partners = "explode(sequence(0, IF(is_core, n_open, n_chunks) - 1)) AS partner"
    return _assign_chunks(members, search).where("n_open > 0").selectExpr("*", partners)


def _apply_per_tile(
    tiles: DataFrame, stocks: DataFrame, compare: Callable, schema: str
) -> DataFrame:
    def on_tile(
        key: tuple[pa.Scalar, ...], tile: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        year, band, *_ = key
        for found in compare(tile, band.as_py()):
            yield found.add_column(0, "year", pa.repeat(year, len(found)))

    placed = tiles.selectExpr(
        *_BUCKET_KEY,
        "symbol",
        "least(chunk, partner) AS left_chunk",
        "greatest(chunk, partner) AS right_chunk",
        "chunk <= partner AS is_left",
        "chunk >= partner AS is_right",
    )
    grouped = placed.join(stocks, _STOCK_KEY).groupBy(
        *_BUCKET_KEY, "left_chunk", "right_chunk"
    )
    return grouped.applyInArrow(on_tile, schema)


def _with_group_symbol(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", "symbol"), _STOCK_KEY, "left")
    return joined.withColumn("group_symbol", F.coalesce("root", "symbol")).drop("root")


def _flag_largest_groups(members: DataFrame) -> DataFrame:
    """Mark the members of each bucket's largest known group."""
    groups = members.groupBy(*_BUCKET_KEY, "group_symbol").count()
    cores = groups.groupBy(*_BUCKET_KEY).agg(
        F.max_by("group_symbol", "count").alias("core")
    )
    marked = join_lookup(members, cores, _BUCKET_KEY)
    return marked.selectExpr(*_BUCKET_KEY, "symbol", "group_symbol = core AS is_core")
