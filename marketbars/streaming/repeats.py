"""Deduplicate a stream without shuffling every duplicate of a hot key to one task.

Spark's stateful operators do no partial aggregation before their shuffle, so these functions add
map-side deduplication. Partitions are processed in bounded chunks, which means a key can still be
emitted once per chunk.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, StructField, StructType

# A chunk is flushed once a deduplication pass finds at least this many distinct keys.
KEYS_PER_CHUNK = 25_000


def deduplicate_within_chunks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key within each input chunk, ordered by ``order_by``."""

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _first_rows_per_chunk(batches, keys, order_by):
            yield from chunk.to_batches()

    return df.mapInArrow(deduplicate_partition, df.schema)


def deduplicate_chunks_and_flag_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], group: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``deduplicate_within_chunks`` and add an ``is_first`` flag.

    The flag marks the first row of each coarser ``group`` within a chunk.
    """

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _first_rows_per_chunk(batches, keys, order_by):
            yield from chunk.append_column(
                "is_first", [_first_occurrence_mask(chunk, group)]
            ).to_batches()

    schema = StructType([*df.schema, StructField("is_first", BooleanType())])
    return df.mapInArrow(deduplicate_partition, schema)


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, however late a duplicate arrives. Keys are never evicted from state."""
    return deduplicate_within_chunks(df, keys).dropDuplicates(list(keys))


def _first_rows_per_chunk(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], order_by: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield one table per chunk with the first row of each key, sorted by ``order_by``."""

    def deduplicate(tables: list[pa.Table]) -> pa.Table:
        combined = pa.concat_tables(tables)
        combined = (
            combined.sort_by([(name, "ascending") for name in order_by])
            if order_by
            else combined
        )
        return combined.filter(_first_occurrence_mask(combined, keys))

    buffer = []
    for batch in batches:
        buffer.append(pa.table(batch))
        # Deduplicate each time the buffer doubles to keep runtime linear and memory usage low.
        if sum(map(len, buffer)) >= 2 * len(buffer[0]):
            buffer = [deduplicate(buffer)]
            if len(buffer[0]) >= KEYS_PER_CHUNK:
                yield buffer.pop()
    if buffer:
        yield deduplicate(buffer)


def _first_occurrence_mask(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return a boolean mask that selects the first row of each key."""
    indexed = table.select(list(keys)).append_column("_place", [np.arange(len(table))])
    first_indices = indexed.group_by(list(keys), use_threads=False).aggregate(
        [("_place", "min")]
    )
    mask = np.zeros(len(table), bool)
    mask[first_indices["_place_min"].to_numpy()] = True
    return mask
