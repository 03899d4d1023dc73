"""Tests for the vectorized text helpers against pure Python reference implementations."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketbars.llm.batches import iter_chunk_slices
from marketbars.llm.words import NOT_ALPHANUMERIC, Words, shingle_texts

texts_strategy = st.lists(
    st.text("aAbÉé𝒳0_.\0 \t\n\x1c\xa0", max_size=60), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(texts_strategy)
def test_tokenization_matches_regex_reference(texts):
    words = Words.of(pa.array(texts), NOT_ALPHANUMERIC)
    expected = [
        re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower()) for text in texts
    ]
    assert words.as_binary().to_pylist() == [
        word for doc_words in expected for word in doc_words
    ]
    assert np.diff(words.bounds).tolist() == [len(doc_words) for doc_words in expected]


@settings(deadline=None, database=None)
@given(texts_strategy, st.integers(1, 5))
def test_shingle_hashes_match_iff_shingles_match(texts, width):
    expected = []
    for text in texts:
        words = text.encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        expected.append(
            Counter(tuple(words[start : start + width]) for start in starts)
        )
    shingle_sets = shingle_texts(pa.array(texts), width)
    hash_sets = [
        set(values)
        for values in np.split(shingle_sets.values, shingle_sets.bounds[1:-1])
    ]
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a.keys() & b.keys()) for a in expected for b in expected
    ]
    assert sorted(shingle_sets.repeats) == sorted(
        n for counts in expected for n in counts.values()
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * index + "y" + "x" * (40 - index) for index in range(41)]
    variants += ["x" * length for length in range(1, 42)] + ["x\0", "\0x"]
    assert len(set(Words.of(pa.array(variants)).hashes())) == len(variants)


def test_chunks_are_size_limited_without_splitting_texts():
    texts = pa.array(["x" * size for size in (600, 600, 5000, 0, 0, 0, 0)])
    chunk_bounds = [
        (chunk.start, chunk.stop) for chunk in iter_chunk_slices(texts, max_bytes=1600)
    ]
    assert chunk_bounds == [(0, 2), (2, 3), (3, 6), (6, 7)]
