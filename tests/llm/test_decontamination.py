"""Test the positional index and benchmark overlap against a brute-force search."""

from random import Random

import numpy as np
import pytest

from marketbars.llm import postings, queries
from marketbars.llm.decontamination import measure_contamination, drop_contaminated
from marketbars.llm.phrase_index import PhraseIndex
from marketbars.llm.postings import Postings, encode_positions
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    text_frame,
    with_conflicting_columns,
    random_words,
)
from tests.made_up import frame

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"


def occurrences(text: list[str], phrase: list[str], slop: int):
    for start in (position for position, word in enumerate(text) if word == phrase[0]):
        remaining = list(phrase)
        for position, word in enumerate(
            text[start : start + len(phrase) + slop], start
        ):
            remaining = remaining[word == remaining[0] :]
            if not remaining:
                yield start, position + 1, position + 1 - start == len(phrase)
                break


def test_position_encoding_round_trips():
    terms = np.zeros(2_200_000, np.int64)
    terms[[0, 127, 255, 16_639, 2_199_999]], terms[[128, 16_512]] = 1, 2
    order = np.array([2, 0, 1])
    keys = Postings.unpack(order, encode_positions(terms).take(order).to_pylist()).keys
    np.testing.assert_array_equal(keys, np.sort(terms << 32 | np.arange(len(terms))))


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_phrase_and_proximity_matches_across_segments_and_blocks(
    spark, folder, monkeypatch, slop
):
    monkeypatch.setattr(postings, "_CANDIDATES_AT_ONCE", 200)
    rng = Random(slop)
    texts = [rng.choices("aaaabbcde", k=rng.randint(0, 40)) for _ in range(120)]
    phrases = [rng.choices("aaabbcdef", k=rng.randint(1, 6)) for _ in range(50)]
    docs = text_frame(spark, map(" ".join, texts))
    PhraseIndex.build(docs, f"{folder}/index", segment_bytes=3000)
    phrases_df = frame(
        spark, enumerate(phrases), "phrase_id BIGINT, terms ARRAY<STRING>"
    )
    actual = PhraseIndex.open(spark, f"{folder}/index").search(
        phrases_df, slop, block_phrases=30
    )
    expected = [
        (doc_id, phrase_id, *occurrence)
        for doc_id, text in enumerate(texts)
        for phrase_id, phrase in enumerate(phrases)
        for occurrence in occurrences(text, phrase, slop)
    ]
    assert_same_rows(actual.drop("segment", "place"), expected)


@pytest.fixture(scope="module")
def odd_benchmark(spark):
    items = [(1, TWELVE_WORDS), (1, TWELVE_WORDS), (2, "Twelve, Éclair!")]
    items += [(None, "nameless"), (3, None), (4, "?")]
    return with_conflicting_columns(frame(spark, items, BENCHMARK_SCHEMA))


def test_handles_edge_case_rows(spark, odd_benchmark):
    long_text = " ".join(random_words(Random(0), 400_000, "abc"))
    rows = [
        (1, None),
        (2, ""),
        (3, f"x {TWELVE_WORDS.upper().replace(' ', '_')}-Éclair x nameless"),
        (4, " ".join(TWELVE_WORDS.split()[:9])),
        (5, " ".join(TWELVE_WORDS.split()[9:]) + " éclair"),
        (6, f"{long_text} {TWELVE_WORDS}"),
        *[(None, "nameless")] * 2,
    ]
    index = PhraseIndex.build(with_conflicting_columns(frame(spark, rows, DOCS_SCHEMA)))
    assert measure_contamination(index, odd_benchmark).orderBy("doc_id").collect() == [
        *[(None, 1, [(0, 1)], 1, [])] * 2,
        (1, 0, [], 0, []),
        (2, 0, [], 0, []),
        (3, 16, [(1, 14), (15, 16)], 14, [1, 2]),
        (4, 9, [], 0, []),
        (5, 4, [], 0, []),
        (6, 400_012, [(400_000, 400_012)], 12, [1]),
    ]


def test_drops_contaminated_rows_by_text_not_doc_id(spark, odd_benchmark):
    near_match = TWELVE_WORDS.replace("six", "six and")
    clean_rows = [(1, "fine"), (1, "fine"), (None, "fine"), (2, None)]
    rows = [*clean_rows, (1, TWELVE_WORDS), (None, TWELVE_WORDS), (3, near_match)]
    docs = with_conflicting_columns(frame(spark, rows, DOCS_SCHEMA))
    actual = drop_contaminated(docs, odd_benchmark)
    assert actual.dtypes == docs.dtypes
    assert_same_rows(actual.select("doc_id", "text"), [*clean_rows, (3, near_match)])
    assert_same_rows(
        drop_contaminated(docs, odd_benchmark, slop=1).select("doc_id", "text"),
        clean_rows,
    )


def test_handles_empty_input(spark, odd_benchmark):
    assert (
        measure_contamination(
            PhraseIndex.build(text_frame(spark, [])), odd_benchmark
        ).collect()
        == []
    )
    index = PhraseIndex.build(text_frame(spark, [TWELVE_WORDS]))
    assert measure_contamination(
        index, frame(spark, [], BENCHMARK_SCHEMA)
    ).collect() == [(0, 12, [], 0, [])]
