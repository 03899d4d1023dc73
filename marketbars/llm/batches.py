"""Pass text to NumPy in chunks of bounded size.

Task memory scales with the chunk size or the longest single text, not with the partition size.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_CHUNK_BYTES = 1 << 20
# Each row counts as at least this many bytes, which also caps the number of rows per chunk.
_MIN_ROW_BYTES = 512


def sanitize_text(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing nulls with empty strings."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def iter_chunk_slices(
    *texts: pa.Array, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices with at most ``max_bytes`` of text. An oversized row gets its own slice."""
    sizes = sum(
        pc.binary_length(column).to_numpy().astype(np.int64) for column in texts
    )
    offsets = np.concatenate(([0], np.maximum(sizes, _MIN_ROW_BYTES).cumsum()))
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(offsets.searchsorted(offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the size of their ``text`` column."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], max_bytes=max_bytes):
            yield batch[chunk]


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``func`` to chunks of a text column and any extra columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in columns))
            for chunk in iter_chunk_slices(columns[0])
        )
        return pa.concat_arrays(list(results))

    return lambda text, *extra_cols: F.arrow_udf(apply, return_type)(
        sanitize_text(text), *extra_cols
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), -1)
