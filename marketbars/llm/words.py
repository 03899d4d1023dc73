"""Vectorized tokenization and word shingling for batches of texts, using flat numpy arrays."""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
# All ASCII characters except letters and digits.
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# 2**64 divided by the golden ratio; its multiples are evenly distributed over the 64-bit range.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - sizes_to_offsets(sizes)[run_ids]


class HashSets(NamedTuple):
    """One set of hashes per text: ``values[bounds[i]:bounds[i + 1]]``, in ascending order."""

    values: np.ndarray
    bounds: np.ndarray
    repeats: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, with ASCII letters lowercased.

    Word ``k`` is ``data[starts[k]:][:lengths[k]]``, and text ``i`` has the words from
    ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> Self:
        """Tokenize texts on the given ASCII separators. Texts must not be null."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        byte_map = bytes.maketrans(separators, b" " * len(separators)).lower()
        # Trailing padding lets ``hashes`` read eight bytes from the start of any word.
        data = np.frombuffer(
            b" ".join([b"", *encoded, b" " * 8]).translate(byte_map), np.uint8
        )
        edges = np.flatnonzero(np.diff(data != ord(" "))) + 1
        starts = edges[::2].copy()
        text_starts = sizes_to_offsets([len(text) + 1 for text in encoded])
        return cls(data, starts, edges[1::2] - starts, starts.searchsorted(text_starts))

    def as_binary(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        word_bytes = self.data[self.data != ord(" ")]
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(self.lengths)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash per word by summing the hashes of all its eight-byte chunks."""
        n_chunks = (self.lengths + 7) // 8
        word_idx, chunk_idx = expand_runs(n_chunks)
        bytes_left = (self.lengths[word_idx] - 8 * chunk_idx).astype(np.uint64)
        unaligned_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        chunks = unaligned_view[self.starts[word_idx] + 8 * chunk_idx] << (
            64 - 8 * np.minimum(bytes_left, 8)
        )
        return np.add.reduceat(
            mix64(chunks + bytes_left * GOLDEN_GAMMA), sizes_to_offsets(n_chunks)[:-1]
        )


def build_shingle_sets(
    word_hashes: np.ndarray, bounds: np.ndarray, width: int
) -> HashSets:
    """Build each text's set of ``width``-word shingles. A shorter, non-empty text yields one."""
    n_words = np.diff(bounds)
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    text_idx, positions = expand_runs(n_shingles)
    starts = bounds[text_idx] + positions
    n_available = n_words[text_idx]
    values = np.zeros(len(text_idx), np.uint64)
    for step in range(width):
        next_hashes = word_hashes.take(starts + step, mode="clip")
        values = values * GOLDEN_GAMMA + next_hashes * (step < n_available)

    raw_offsets = sizes_to_offsets(n_shingles)
    for start, end in pairwise(raw_offsets.tolist()):
        values[start:end].sort()
    distinct_idx = np.flatnonzero((positions == 0) | (values != np.roll(values, 1)))
    counts = np.diff(distinct_idx, append=len(values))
    return HashSets(
        values[distinct_idx], distinct_idx.searchsorted(raw_offsets), counts
    )


def shingle_texts(texts: pa.Array, width: int) -> HashSets:
    """Tokenize texts on whitespace and return their shingle sets."""
    words = Words.of(texts)
    return build_shingle_sets(words.hashes(), words.bounds, width)
