"""Executor-side matrix operations on a batch or tile of yearly return vectors.

A tile has one row per stock: ``symbol``, ``days``, ``moves``, ``signature``, and the flags
``is_left`` and ``is_right``. Every left-side stock is compared with every right-side stock. A tile
is streamed as Arrow batches, and only one copy of its vectors is held in memory, in small blocks.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DAYS_PER_YEAR = 366
HYPERPLANE_SEED = 0
_BLOCK_ROWS = 500


class _VectorBlock(NamedTuple):
    """A block of vectors with the same left/right flags, at offset ``start`` in the tile."""

    start: int
    matrix: np.ndarray
    is_left: bool
    is_right: bool


def to_dense_matrix(days: pa.ListArray, returns: pa.ListArray) -> np.ndarray:
    """Build a dense matrix of stocks by day of year, filling missing days with 0."""
    matrix = np.zeros((len(days), DAYS_PER_YEAR))
    row_indices = np.repeat(np.arange(len(days)), days.value_lengths().to_numpy())
    matrix[row_indices, days.flatten().to_numpy() - 1] = returns.flatten().to_numpy()
    return matrix


def compute_lsh_signatures(matrix: np.ndarray, bits: int, bands: int) -> np.ndarray:
    """Compute an LSH hash for each row and band, using ``bits`` random hyperplanes per band."""
    rng = np.random.default_rng(HYPERPLANE_SEED)
    band_signs = (
        matrix @ rng.standard_normal((DAYS_PER_YEAR, bits)) > 0 for _ in range(bands)
    )
    return np.column_stack(
        [signs @ (1 << np.arange(bits, dtype=np.int32)) for signs in band_signs]
    )


def find_similar_pairs(
    tile: Iterable[pa.RecordBatch], threshold: float, band: int
) -> Iterator[pa.RecordBatch]:
    """Yield pairs meeting the threshold, skipping those that shared a bucket in an earlier band."""
    stocks, ranks, blocks = _load_tile(tile)
    symbols = stocks["symbol"]
    prior_bands = (
        stocks["signature"].flatten().to_numpy().reshape(len(stocks), -1)[:, :band]
    )
    for idx_a, idx_b, cosines in _iter_pairs_above_threshold(blocks, ranks, threshold):
        is_new = np.ones(len(idx_a), bool)
        for buckets in prior_bands.T:
            is_new &= buckets[idx_a] != buckets[idx_b]
        pairs = [
            symbols.take(idx_a[is_new]),
            symbols.take(idx_b[is_new]),
            cosines[is_new],
        ]
        yield pa.record_batch(pairs, ["symbol_a", "symbol_b", "similarity"])


def find_spanning_edges(
    tile: Iterable[pa.RecordBatch], threshold: float
) -> pa.RecordBatch:
    """Return edges from each stock to the smallest symbol in its tile-local connected component."""
    stocks, ranks, blocks = _load_tile(tile)
    symbols = stocks["symbol"]
    roots = np.arange(len(stocks))
    for idx_a, idx_b, _ in _iter_pairs_above_threshold(blocks, ranks, threshold):
        while (roots_differ := roots[idx_a] != roots[idx_b]).any():
            pair_roots = roots[idx_a[roots_differ]], roots[idx_b[roots_differ]]
            np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    edges = pa.record_batch({"node": symbols, "root": symbols.take(roots)})
    return edges.filter(roots != np.arange(len(stocks)))


def _load_tile(
    tile: Iterable[pa.RecordBatch],
) -> tuple[pa.RecordBatch, np.ndarray, list[_VectorBlock]]:
    """Return the stocks sorted by symbol, each vector's rank in that order, and the blocks."""
    chunks, blocks, start = [], [], 0
    for batch in tile:
        left_mask = np.array(batch["is_left"])
        right_mask = np.array(batch["is_right"])
        for is_left, is_right in product((True, False), repeat=2):
            row_indices = np.flatnonzero(
                (left_mask == is_left) & (right_mask == is_right)
            )
            for offset in range(0, len(row_indices), _BLOCK_ROWS):
                chunk = batch.take(row_indices[offset : offset + _BLOCK_ROWS])
                blocks.append(
                    _VectorBlock(
                        start,
                        to_dense_matrix(chunk["days"], chunk["moves"]),
                        is_left,
                        is_right,
                    )
                )
                chunks.append(chunk.drop_columns(["days", "moves"]))
                start += len(chunk)
    stocks = pa.concat_batches(chunks)
    order = pc.sort_indices(stocks["symbol"]).to_numpy()
    return stocks.take(order), np.argsort(order), blocks


def _iter_pairs_above_threshold(
    blocks: list[_VectorBlock], ranks: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the lower ranks, higher ranks and cosine similarities of matches per block pair."""
    for block_a, block_b in combinations_with_replacement(blocks, 2):
        if (block_a.is_left and block_b.is_right) or (
            block_a.is_right and block_b.is_left
        ):
            cosines = block_a.matrix @ block_b.matrix.T
            is_match = cosines >= threshold
            # Within a block, keep the strict upper triangle to skip self-pairs and duplicates.
            is_match = np.triu(is_match, 1) if block_a is block_b else is_match
            if is_match.any():
                row_indices, col_indices = np.nonzero(is_match)
                pair_ranks = (
                    ranks[block_a.start + row_indices],
                    ranks[block_b.start + col_indices],
                )
                yield np.minimum(*pair_ranks), np.maximum(*pair_ranks), cosines[
                    row_indices, col_indices
                ]
