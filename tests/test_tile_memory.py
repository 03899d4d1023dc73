"""Test that pairwise comparison of a tile uses little more memory than one copy of its vectors."""

import tracemalloc

import numpy as np
import pyarrow as pa

from marketbars.functions import vectors


def crowd(start_id: int, num_stocks: int, is_left: bool) -> pa.RecordBatch:
    """Build a record batch of synthetic stocks with identical return vectors."""
    columns = {
        "symbol": [
            f"S{stock_id:05}" for stock_id in range(start_id, start_id + num_stocks)
        ],
        "days": [np.arange(1, 257, dtype=np.int16)] * num_stocks,
        "moves": [np.full(256, 1 / 16)] * num_stocks,
        "is_left": [is_left] * num_stocks,
        "is_right": [not is_left] * num_stocks,
    }
    return pa.record_batch(columns)


def test_peak_memory_is_bounded_when_all_pairs_in_tile_match():
    batches = [crowd(1000 * i, 1000, is_left=i % 2 == 0) for i in reversed(range(8))]
    tracemalloc.start()
    try:
        edges = vectors.find_spanning_edges(iter(batches), 0.9)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert edges.to_pylist() == [
        {"node": f"S{n:05}", "root": "S00000"} for n in range(1, 8000)
    ]
    assert peak_bytes < 8000 * vectors.DAYS_PER_YEAR * 8 + (32 << 20)
