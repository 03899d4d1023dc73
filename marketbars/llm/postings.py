"""Encode the positional posting lists of an index segment and intersect them to match phrases."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from marketbars.llm.words import sizes_to_offsets, expand_runs

NO_TERM = -1
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_CANDIDATES_AT_ONCE = 500_000


def encode_positions(term_ids: np.ndarray) -> pa.Array:
    """Encode each term's positions in ``term_ids`` as a posting list, in term id order from 0.

    Lists are stored as delta-encoded varints: seven data bits per byte and a high continuation bit.
    """
    keys = np.sort(
        term_ids.astype(np.int64) << _POSITION_BITS | np.arange(len(term_ids))
    )
    positions = keys & _POSITION_MASK
    list_offsets = sizes_to_offsets(np.bincount(term_ids))
    deltas = np.diff(positions, prepend=0)
    deltas[list_offsets[:-1]] = positions[list_offsets[:-1]]

    byte_offsets = sizes_to_offsets(
        1 + sum(deltas >= 1 << bits for bits in range(7, _POSITION_BITS, 7))
    )
    encoded = np.empty(byte_offsets[-1], np.uint8)
    write_offsets = byte_offsets[:-1]
    while len(deltas):
        has_more = deltas > 127
        encoded[write_offsets] = deltas & 127 | has_more << 7
        deltas, write_offsets = deltas[has_more] >> 7, write_offsets[has_more] + 1
    buffers = [
        None,
        pa.py_buffer(byte_offsets[list_offsets].astype(np.int32)),
        pa.py_buffer(encoded),
    ]
    return pa.Array.from_buffers(pa.binary(), len(list_offsets) - 1, buffers)


@dataclass(frozen=True)
class Postings:
    """Posting lists stored as one sorted array of bit-packed (term id, position) keys."""

    keys: np.ndarray

    @classmethod
    def unpack(cls, term_ids: np.ndarray, encoded_lists: list[bytes]) -> Self:
        """Decode the posting lists of the given term ids."""
        data = np.frombuffer(b"".join(encoded_lists), np.uint8)
        varint_ends = np.flatnonzero(data < 128) + 1
        _, byte_idx = expand_runs(np.diff(varint_ends, prepend=0))
        prefix_sums = sizes_to_offsets((data & 127).astype(np.int64) << 7 * byte_idx)
        list_offsets = sizes_to_offsets([len(encoded) for encoded in encoded_lists])
        list_idx = list_offsets.searchsorted(varint_ends) - 1
        positions = prefix_sums[varint_ends] - prefix_sums[list_offsets[list_idx]]
        return cls(
            np.sort(term_ids.astype(np.int64)[list_idx] << _POSITION_BITS | positions)
        )

    def find(self, phrases: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (phrase index, start, end) for in-order matches within ``slop``.

        Each row of ``phrases`` holds term ids, padded with ``NO_TERM``. The cost scales with the
        posting list of a phrase's rarest term, regardless of how frequent its other terms are.
        """
        list_offsets = sizes_to_offsets(
            np.bincount(self.keys >> _POSITION_BITS, minlength=phrases.max() + 1)
        )
        list_sizes = np.where(
            phrases == NO_TERM, len(self.keys) + 1, np.diff(list_offsets)[phrases]
        )
        eligible = np.flatnonzero(list_sizes.all(axis=1))
        batch_ids = (
            list_sizes[eligible].min(axis=1).cumsum()
            * (slop + 1)
            // _CANDIDATES_AT_ONCE
        )
        for batch in np.split(eligible, np.flatnonzero(np.diff(batch_ids)) + 1):
            rarest_first = list_sizes[batch].argsort(axis=1)
            phrase_idx, start = self._candidates(
                phrases[batch], rarest_first, list_offsets, slop
            )
            phrase_idx, start, end = self._confirm(
                phrases[batch], phrase_idx, start, slop
            )
            yield batch[phrase_idx], start, end

    def _candidates(
        self,
        phrases: np.ndarray,
        rarest_first: np.ndarray,
        list_offsets: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Intersect the posting lists, each shifted back by its term's offset, to within ``slop``."""
        anchors = np.take_along_axis(phrases, rarest_first[:, :1], axis=1)[:, 0]
        phrase_idx, posting_idx = expand_runs(
            list_offsets[anchors + 1] - list_offsets[anchors]
        )
        positions = (
            self.keys[list_offsets[anchors[phrase_idx]] + posting_idx] & _POSITION_MASK
        )
        start = positions - rarest_first[phrase_idx, 0]
        for term_offsets in rarest_first.T[1:]:
            term_ids = phrases[phrase_idx, term_offsets[phrase_idx]]
            expected = start + term_offsets[phrase_idx]
            within_slop = (
                self._next(term_ids, np.maximum(expected - slop, 0)) <= expected + slop
            )
            keep_mask = within_slop | (term_ids == NO_TERM)
            phrase_idx = phrase_idx[keep_mask]
            start = start[keep_mask]
        return phrase_idx, start

    def _confirm(
        self,
        phrases: np.ndarray,
        phrase_idx: np.ndarray,
        latest_start: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, ...]:
        """Verify candidates by greedily matching terms from every start that ``slop`` allows."""
        starts = np.maximum(latest_start[:, None] - np.arange(slop + 1), 0)
        candidate_keys = np.unique(phrase_idx[:, None] << _POSITION_BITS | starts)
        phrase_idx = candidate_keys >> _POSITION_BITS
        start = candidate_keys & _POSITION_MASK
        end = start
        for offset, term_ids in enumerate(phrases.T):
            is_padding = term_ids[phrase_idx] == NO_TERM
            end = np.where(is_padding, end, self._next(term_ids[phrase_idx], end) + 1)
            keep_mask = end - start <= offset + 1 + (slop if offset else 0)
            phrase_idx = phrase_idx[keep_mask]
            start = start[keep_mask]
            end = end[keep_mask]
        return phrase_idx, start, end

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value past the end."""
        base_keys = term_ids.astype(np.int64) << _POSITION_BITS
        key_idx = self.keys.searchsorted(base_keys + positions)
        next_positions = self.keys.take(key_idx, mode="clip") - base_keys
        return np.where(key_idx < len(self.keys), next_positions, _POSITION_MASK)
