"""Multi-probe cross-polytope locality-sensitive hashing (LSH) for unit vectors.

See Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015).
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

from marketbars.llm.words import GOLDEN_GAMMA, mix64

# Pad vectors to at least this dimension, since low dimensions allow too few distinct rotations.
_MIN_PADDED_DIM = 64
_ROTATION_ROUNDS = 3
_TRIAL_PAIRS = 1_000
# A vector is shuffled to every bucket it shares, so random collisions must be rare in each table.
_RANDOM_COLLISION_BUDGET = 0.01


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(d log d) time."""
    dim, n_columns = columns.shape
    for level in range(dim.bit_length() - 1):
        halves = columns.reshape(1 << level, 2, -1)
        columns = np.stack(
            (halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]), axis=1
        )
    return columns.reshape(dim, n_columns) / dim**0.5


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Hashes vectors with a small angular distance to a common bucket.

    Each hash rotates the vector and selects the nearest signed axis. A table's bucket key combines
    ``hashes`` such values, so each extra hash shrinks buckets by a factor of at least 128. Vectors
    are also assigned to their next-closest buckets, for a total of ``probes`` per table.
    """

    tables: int
    hashes: int
    probes: int = 4
    seed: int = 0

    @classmethod
    def tuned(cls, n_vectors: int, dim: int, cosine: float, miss_rate: float) -> Self:
        """Tune for a false negative rate near ``miss_rate`` at ``cosine``, for any dataset size.

        Uses enough hashes to make collisions between unrelated vectors rare. Per-table recall
        depends only on the angle, so it is estimated from random pairs.
        """
        min_buckets = max(n_vectors, 1) * cls.probes**2 / _RANDOM_COLLISION_BUDGET
        single_table = cls(
            1, max(2, math.ceil(math.log(min_buckets, 2 * _padded_dim(dim))))
        )
        rng = np.random.default_rng(0)
        bases, _ = np.linalg.qr(
            rng.standard_normal((_TRIAL_PAIRS, _padded_dim(dim), 2))
        )
        pairs = bases[:, :, 0], bases @ [cosine, math.sqrt(1 - cosine**2)]
        left_buckets, right_buckets = map(single_table.buckets, pairs)
        n_collisions = (
            (left_buckets[:, :, None] == right_buckets[:, None, :])
            .any(axis=(1, 2))
            .sum()
        )
        if not n_collisions:
            raise ValueError(f"a cosine of {cosine} is too low to be found by hashing")
        n_tables = math.log(miss_rate) / math.log1p(-n_collisions / (_TRIAL_PAIRS + 1))
        return cls(math.ceil(n_tables), single_table.hashes)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row's buckets in table order. Vectors of different dimensions share none."""
        n_vectors, dim = vectors.shape
        padded_dim = _padded_dim(dim)
        columns = np.zeros((padded_dim, n_vectors), np.float32)
        columns[:dim] = vectors.T
        random_bits = np.arange(
            self.tables * self.hashes * _ROTATION_ROUNDS * padded_dim, dtype=np.uint64
        )
        random_bits = mix64(mix64(random_bits * GOLDEN_GAMMA + self.seed) + dim)
        bits_by_table = random_bits.reshape(
            self.tables, self.hashes, _ROTATION_ROUNDS, padded_dim
        )
        return np.hstack([self._probe(columns, bits) for bits in bits_by_table]).view(
            np.int64
        )

    def _probe(self, columns: np.ndarray, random_bits: np.ndarray) -> np.ndarray:
        """Return one table's primary bucket, then the closest buckets that differ in one hash."""
        rotated = np.stack(
            [_rotate(columns, hash_bits).T for hash_bits in random_bits], axis=1
        )
        axes = np.argsort(-np.abs(rotated), axis=2)[:, :, : self.probes]
        values = np.take_along_axis(rotated, axes, axis=2)
        axis_hashes = mix64(
            (2 * axes + (values < 0)).astype(np.uint64) + random_bits[:, 0, :1]
        )
        primary = axis_hashes[:, :, 0].sum(axis=1, keepdims=True)
        hash_deltas = (axis_hashes[:, :, 1:] - axis_hashes[:, :, :1]).reshape(
            len(primary), -1
        )
        gaps = (np.abs(values[:, :, :1]) - np.abs(values[:, :, 1:])).reshape(
            len(primary), -1
        )
        closest = gaps.argsort(axis=1)[:, : self.probes - 1]
        return np.hstack(
            (primary, primary + np.take_along_axis(hash_deltas, closest, axis=1))
        )


def _padded_dim(dim: int) -> int:
    return max(_MIN_PADDED_DIM, 1 << (dim - 1).bit_length())


def _rotate(columns: np.ndarray, random_bits: np.ndarray) -> np.ndarray:
    """Apply a pseudo-random rotation: random sign flips, then a Hadamard transform, per round."""
    for round_bits in random_bits:
        columns = hadamard_transform(
            columns * (1 - 2 * (round_bits >> 63).astype(np.float32))[:, None]
        )
    return columns
