"""Language identification with hyperdimensional profiles.

Each letter maps to a random vector of +1 and -1. A trigram binds its letters by rotating each
vector by its position and multiplying them. A text's profile bundles (sums) its trigrams, and a
language's prototype bundles the profiles of its training texts. See Joshi, Halseth and Kanerva,
"Language Geometry using Random Indexing" (2016).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.batches import (
    split_text_batches,
    make_text_udf,
    to_lists,
    sanitize_text,
)
from marketbars.llm.words import GOLDEN_GAMMA, mix64

UNDETERMINED = "und"
_TRIGRAM_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-prototype language classifier with one unit-length row per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def train(
        cls, docs: DataFrame, dimensions: int = 2048, max_languages: int = 1000
    ) -> Self:
        """Train one prototype per ``lang`` by summing the profiles of its ``text`` values.

        Rows with a null language or no letters are ignored, and empty input gives an empty model.
        Duplicate rows each count, and other columns are ignored. The model is serialized with every
        task, so more than ``max_languages`` languages raises ``ValueError``.
        """

        def sum_partition_profiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = defaultdict(int)
            for batch in split_text_batches(batches):
                labels = batch["lang"].dictionary_encode()
                profiles = sum_trigram_profiles(
                    batch["text"], labels.indices.to_numpy(), dimensions
                )
                for lang, vector in zip(labels.dictionary.to_pylist(), profiles):
                    sums[lang] += vector.astype(np.int64)
            if sums:
                vectors = to_lists(np.stack(list(sums.values())))
                yield pa.record_batch({"lang": list(sums), "vector": vectors})

        labeled_docs = docs.filter(F.col("lang").isNotNull())
        examples = labeled_docs.select(
            F.col("lang").cast("string"), sanitize_text("text").alias("text")
        )
        prototype_rows = (
            examples.mapInArrow(
                sum_partition_profiles, "lang STRING, vector ARRAY<BIGINT>"
            )
            .select("lang", F.posexplode("vector").alias("axis", "value"))
            .groupBy("lang", "axis")
            .agg(F.sum("value").alias("value"))
            .groupBy("lang")
            .agg(
                F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
                    "vector"
                )
            )
            .filter(F.exists("vector", lambda value: value != 0))
            .orderBy("lang")
            .take(max_languages + 1)
        )
        if len(prototype_rows) > max_languages:
            raise ValueError(f"the documents name more than {max_languages} languages")
        vectors = np.array([row.vector for row in prototype_rows], float).reshape(
            -1, dimensions
        )
        return cls(tuple(row.lang for row in prototype_rows), _normalize_rows(vectors))

    def identify(self, text: Column | str) -> Column:
        """Return the nearest prototype's ``lang`` and its cosine similarity ``score``, clipped at 0.

        Texts are never truncated. The result is ``und`` with score 0 if the text is null or has no
        letters, or if the model is empty. Ties resolve to the first language.
        """
        return make_text_udf(self._nearest, "lang STRING, score DOUBLE")(text)

    def _nearest(self, texts: pa.Array) -> pa.StructArray:
        profiles = _normalize_rows(
            sum_trigram_profiles(texts, np.arange(len(texts)), self.prototypes.shape[1])
        )
        undetermined = np.where(profiles.any(axis=1), -np.inf, 0)
        cosines = np.column_stack((undetermined, profiles @ self.prototypes.T)).round(9)
        labels = pa.array([UNDETERMINED, *self.languages]).take(cosines.argmax(axis=1))
        scores = pa.array(cosines.max(axis=1).clip(0, 1))
        return pa.StructArray.from_arrays([labels, scores], ["lang", "score"])


def encode_letters(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a pseudorandom vector per letter, seeded only by its code point. A set bit means -1."""
    word_indices = np.arange(dimensions // 64 + 1, dtype=np.uint64)
    hashed = mix64(
        ((code_points.astype(np.uint64)[:, None] << 32) + word_indices) * GOLDEN_GAMMA
    )
    return np.unpackbits(hashed.astype("<u8").view(np.uint8), axis=1, count=dimensions)


def sum_trigram_profiles(
    texts: pa.Array, group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the text profiles by group, where ``group_ids`` holds each text's zero-based group.

    A trigram's weight is roughly proportional to the square root of its count in the text, so a
    frequently repeated word does not dominate. Integer weights keep the sums exact in any order.
    """
    alphabet, trigrams, trigram_ids, text_ids, counts = _count_trigrams(texts)
    weights = np.rint(4 * np.sqrt(counts)).astype(np.float32)
    letter_vectors = encode_letters(alphabet, dimensions)
    rotated = [
        np.packbits(np.roll(letter_vectors, shift, axis=1), axis=1)
        for shift in (2, 1, 0)
    ]

    sums = np.zeros((group_ids.max() + 1, dimensions))
    for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
        first, middle, last = trigrams[start : start + _TRIGRAM_BATCH_SIZE].T
        packed_vectors = rotated[0][first] ^ rotated[1][middle] ^ rotated[2][last]
        sign_bits = np.unpackbits(packed_vectors, axis=1, count=dimensions).astype(
            np.float32
        )
        batch = slice(*trigram_ids.searchsorted([start, start + len(packed_vectors)]))
        group_weights = np.zeros((len(sums), len(packed_vectors)), np.float32)
        np.add.at(
            group_weights,
            (group_ids[text_ids[batch]], trigram_ids[batch] - start),
            weights[batch],
        )
        sums += group_weights.sum(axis=1, keepdims=True) - 2 * (
            group_weights @ sign_bits
        )
    return sums


def _count_trigrams(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Count the lowercase trigrams centered on each letter, treating non-letters as spaces.

    Returns the alphabet's code points, the distinct trigrams as indices into the alphabet, and the
    counts as three parallel arrays (trigram id, text id, count) sorted by trigram.
    """
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
    )
    alphabet_index = np.bincount(code_points)
    distinct_points = np.flatnonzero(alphabet_index)
    normalized = [
        ord(char.lower()[0] if char.isalpha() else " ")
        for char in map(chr, distinct_points)
    ]
    alphabet, alphabet_index[distinct_points] = np.unique(
        normalized, return_inverse=True
    )

    size = len(alphabet)
    letters = alphabet_index[code_points]
    codes = (letters[:-2] * size + letters[1:-1]) * size + letters[2:]
    char_text_ids = np.repeat(
        np.arange(len(strings)), [len(string) + 1 for string in strings]
    )[:-1]
    keys, counts = np.unique(
        (codes * len(strings) + char_text_ids)[letters[1:-1] > 0], return_counts=True
    )
    sorted_codes, text_ids = np.divmod(keys, len(strings))
    is_new = np.diff(sorted_codes, prepend=-1) > 0
    trigrams = np.column_stack(
        np.unravel_index(sorted_codes[is_new], (size, size, size))
    )
    return alphabet, trigrams, is_new.cumsum() - 1, text_ids, counts


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Normalize integer-valued rows to unit length, leaving all-zero rows unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
