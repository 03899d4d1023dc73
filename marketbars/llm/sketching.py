"""Fast similarity sketches of sets, with LSH banding to hash similar sets to the same bucket.

See Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Two sketches match in a
coordinate with probability equal to the sets' Jaccard similarity, and the match count satisfies
the same Chernoff bounds as independent MinHashes. Computing t coordinates costs O(n + t log t)
rather than O(n t).
"""

import math
from typing import NamedTuple, Self

import numpy as np

from marketbars.llm.words import GOLDEN_GAMMA, HashSets, mix64

EMPTY_BIN = np.uint64(2**64 - 1)
PARITY_WORDS = 16
_MAX_BAND_WIDTH = 6


def compute_similarity_sketches(sets: HashSets, size: int) -> np.ndarray:
    """Compute a sketch of ``size`` coordinates per set. Only empty sets yield ``EMPTY_BIN``.

    Each round hashes every element to a bin and a value. A bin keeps its minimum value, with
    earlier rounds taking precedence, so a sketch is final once all its bins are filled. After
    ``size`` rounds, each further round assigns all elements to one bin, filling the remaining bins.
    """
    sketches = np.full((len(sets.sizes), size), EMPTY_BIN)
    elements = sets.values
    set_ids = sets.owners
    is_active = sets.sizes > 0
    for round_idx, seed in enumerate(
        np.arange(1, 2 * size + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ):
        if not is_active.any():
            break
        hashed = mix64(elements + seed)
        bins = (
            ((hashed & 0xFFFF) * size >> 16).astype(np.int64)
            if round_idx < size
            else round_idx - size
        )
        np.minimum.at(
            sketches.reshape(-1), set_ids * size + bins, hashed >> 16 | round_idx << 48
        )
        is_active[is_active] = sketches[is_active].max(axis=1) == EMPTY_BIN
        element_mask = is_active[set_ids]
        elements = elements[element_mask]
        set_ids = set_ids[element_mask]
    return sketches


class LSHBanding(NamedTuple):
    """LSH banding scheme: sets share a bucket if all ``width`` coordinates of any band match."""

    bands: int
    width: int

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float) -> Self:
        """Choose bands so the false-negative rate at ``threshold`` is at most ``miss_rate``."""
        widths = range(1, _MAX_BAND_WIDTH + 1)
        width = max((width for width in widths if threshold**width >= 0.25), default=1)
        band_miss_rate = max(1 - threshold**width, miss_rate)
        return cls(math.ceil(math.log(miss_rate) / math.log(band_miss_rate)), width)

    def buckets(self, sets: HashSets) -> np.ndarray:
        """Return each set's bucket hash for every band."""
        size = self.bands * self.width
        hashed = mix64(
            compute_similarity_sketches(sets, size)
            + np.arange(size, dtype=np.uint64) * GOLDEN_GAMMA
        )
        return hashed.reshape(-1, self.bands, self.width).sum(axis=2).view(np.int64)


def compute_fingerprints(sets: HashSets) -> np.ndarray:
    """Compute a fingerprint of two 64-bit words per set, for exact duplicate detection."""
    sums = np.zeros((2, len(sets.sizes)), np.uint64)
    for row, values in zip(sums, (mix64(sets.values), mix64(~sets.values))):
        np.add.at(row, sets.owners, values)
    return sums.view(np.int64)


def compute_parity_bitmaps(sets: HashSets) -> np.ndarray:
    """Compute a bitmap per set in which each element flips one bit.

    Shared elements cancel out, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference.
    """
    bits = mix64(sets.values) % (64 * PARITY_WORDS)
    bitmaps = np.zeros((len(sets.sizes), PARITY_WORDS), np.uint64)
    np.bitwise_xor.at(bitmaps, (sets.owners, bits // 64), np.uint64(1) << bits % 64)
    return bitmaps.view(np.int64)
