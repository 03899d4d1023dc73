"""A text quality classifier using boosted trees over document-level statistics."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.batches import make_text_udf, to_lists
from marketbars.llm.boosting import BoostedTrees, BoostingParams
from marketbars.llm.words import Words, build_shingle_sets
from marketbars.operators.joins import join_lookup

_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "sentence_marks": _PUNCTUATION.encode(),
    "symbols": bytes(
        ord(char) for char in string.punctuation if char not in _PUNCTUATION
    ),
    "not_ascii": bytes(range(128, 256)),
}


@dataclass(frozen=True)
class QualityModel:
    """Predicts the probability that a text would be labelled high quality."""

    trees: BoostedTrees

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        boosting: BoostingParams = BoostingParams(),
    ) -> Self:
        """Train on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

        Spark computes the features, and the trees are fitted on at most ``max_examples`` rows,
        sampled by a hash of the id. Null labels and ids are ignored. Rows are deduplicated, and
        conflicting labels resolve to 0. With no training examples, every score is 0.5.
        """
        labels_by_doc = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
        doc_labels = labels_by_doc.agg(F.min("quality").alias("quality"))
        id_hash = F.xxhash64("doc_id")
        ordered_labels = doc_labels.join(
            docs.select("doc_id"), "doc_id", "semi"
        ).orderBy(id_hash)
        texts = join_lookup(
            docs.select("doc_id", "text"),
            ordered_labels.limit(max_examples),
            ["doc_id"],
        )
        features_udf = make_text_udf(
            lambda batch: to_lists(_build_feature_matrix(batch)), "ARRAY<DOUBLE>"
        )
        featurized = texts.select(
            "doc_id", "quality", features_udf("text").alias("sample")
        ).distinct()
        examples = featurized.orderBy(id_hash, "sample").limit(max_examples).toArrow()

        n_features = len(compute_text_statistics(pa.array([""])))
        features = (
            pc.list_flatten(examples["sample"]).to_numpy().reshape(-1, n_features)
        )
        return cls(BoostedTrees.fit(features, examples["quality"].to_numpy(), boosting))

    def score(self, text: Column | str) -> Column:
        """Return a quality score from 0 to 1, based only on the full, untruncated text.

        Identical texts get the same score regardless of other columns. Null is scored as empty text.
        """
        trees = self.trees
        return make_text_udf(
            lambda texts: pa.array(trees.chances(_build_feature_matrix(texts))),
            "DOUBLE",
        )(text)


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute named statistics with one value per text. Ratios with a zero denominator are 0."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return {
        **_compute_byte_statistics(encoded),
        **_compute_word_statistics(texts),
        **_compute_line_statistics(encoded),
    }


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values()))


def _compute_byte_statistics(encoded: list[bytes]) -> dict[str, np.ndarray]:
    counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), None, 256) for text in encoded]
    )
    n_bytes = counts.sum(axis=1)
    frequencies = counts / np.maximum(n_bytes, 1)[:, None]
    entropy = -(frequencies * np.log2(np.where(counts, frequencies, 1))).sum(axis=1)
    class_counts = {
        name: counts[:, list(codes)].sum(axis=1)
        for name, codes in _BYTE_CLASSES.items()
    }
    class_ratios = {
        name: count / np.maximum(n_bytes, 1) for name, count in class_counts.items()
    }
    return {"n_bytes": n_bytes, "byte_entropy": entropy, **class_ratios}


def _compute_word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    hashes = words.hashes()
    n_words = np.diff(words.bounds)
    text_idx = np.repeat(np.arange(len(texts)), n_words)
    denominator = np.maximum(n_words, 1)
    first_bytes = words.data[words.starts]
    last_bytes = words.data[words.starts + words.lengths - 1]
    repeats_previous = (hashes == np.roll(hashes, 1)) & (
        np.diff(text_idx, prepend=-1) == 0
    )
    per_word = {
        "word_length": words.lengths,
        "short_words": (words.lengths <= 3) & _is_letter(first_bytes),
        "long_words": words.lengths >= 15,
        "words_starting_with_letter": _is_letter(first_bytes),
        "words_ending_with_letter": _is_letter(last_bytes),
        "words_said_twice": repeats_previous,
    }
    totals = {
        name: np.bincount(text_idx, values, len(texts))
        for name, values in per_word.items()
    }
    for ngram_size in (1, 3):
        shingle_sets = build_shingle_sets(hashes, words.bounds, ngram_size)
        max_repeats = np.zeros(len(texts), np.int64)
        np.maximum.at(max_repeats, shingle_sets.owners, shingle_sets.repeats - 1)
        totals[f"repeats_of_commonest_{ngram_size}gram"] = max_repeats
        totals[f"repeated_{ngram_size}grams"] = np.bincount(
            shingle_sets.owners, shingle_sets.repeats - 1, len(texts)
        )
    return {
        "n_words": n_words,
        **{name: total / denominator for name, total in totals.items()},
    }


def _is_letter(lower_case_bytes: np.ndarray) -> np.ndarray:
    is_ascii_letter = (lower_case_bytes >= ord("a")) & (lower_case_bytes <= ord("z"))
    return is_ascii_letter | (lower_case_bytes >= 128)


def _compute_line_statistics(encoded: list[bytes]) -> dict[str, np.ndarray]:
    lines_per_text = [
        list(filter(None, map(bytes.strip, text.split(b"\n")))) for text in encoded
    ]
    n_lines = np.array([len(lines) for lines in lines_per_text])
    totals = {
        "line_length": [sum(map(len, lines)) for lines in lines_per_text],
        "repeated_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "finished_lines": [
            sum(line[-1] in b'.?"' for line in lines) for lines in lines_per_text
        ],
    }
    ratios = {
        name: np.array(total) / np.maximum(n_lines, 1) for name, total in totals.items()
    }
    return {"n_lines": n_lines, **ratios}
