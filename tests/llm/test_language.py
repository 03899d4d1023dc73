"""Test language identification: trigram profiles, held-out accuracy and edge cases."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from marketbars.llm import queries
from marketbars.llm.language import LanguageModel, sum_trigram_profiles, encode_letters
from tests.llm.corpus import text_frame, with_conflicting_columns, random_words
from tests.made_up import frame

SCHEMA = "lang STRING, text STRING"
ALPHABETS = {"la": "aeilmnst", "el": "αβγδεικλ", "zh": "的一是不了人我在"}


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = Random(0)
    rows = [
        (lang, " ".join(random_words(rng, 900, letters)))
        for lang, letters in ALPHABETS.items()
    ]
    rows += [
        rows[0],
        (None, "qqq www"),
        ("la", None),
        ("no letters", "123"),
        (None, None),
    ]
    return LanguageModel.train(with_conflicting_columns(frame(spark, rows, SCHEMA)))


def identify(spark, model: LanguageModel, *texts: str | None) -> list:
    docs = with_conflicting_columns(text_frame(spark, texts))
    return [
        prediction
        for _, prediction in sorted(
            docs.select("doc_id", model.identify("text")).collect()
        )
    ]


def test_profile_equals_sum_of_products_of_rotated_letter_vectors():
    texts = ["Ab ab, ÉAB! c", "", " ".join(random_words(Random(1), 600))]
    for text, profile in zip(
        texts, sum_trigram_profiles(pa.array(texts), np.arange(3), 100)
    ):
        padded_words = [f" {word} " for word in re.findall(r"[^\W\d]+", text.lower())]
        trigrams = Counter(
            word[n : n + 3] for word in padded_words for n in range(len(word) - 2)
        )
        expected = np.zeros(100)
        for trigram, count in trigrams.items():
            a, b, c = 1 - 2.0 * encode_letters(
                np.array([ord(char) for char in trigram]), 100
            )
            expected += round(4 * count**0.5) * np.roll(a, 2) * np.roll(b, 1) * c
        np.testing.assert_array_equal(profile, expected)


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    ground_truth = queries.read_corpus_table(spark, sample_dir, "documents")
    predictions = (
        queries.document_languages(spark, sample_dir)
        .join(ground_truth, "doc_id")
        .collect()
    )
    assert len(predictions) == ground_truth.count() and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        > 0.98
    )


def test_supports_any_script_and_marks_text_without_letters_undetermined(spark, model):
    assert model.languages == ("el", "la", "zh")
    predictions = identify(
        spark, model, "ΑΒΓ δεικ", "我在一不了", "MAIN salt", None, "", " 12 ?! "
    )
    assert [row.lang for row in predictions] == ["el", "zh", "la", "und", "und", "und"]
    assert [row.score > 0 for row in predictions] == [True] * 3 + [False] * 3


def test_classifies_long_text_without_truncation(spark, model):
    rng = Random(2)
    prefix = random_words(rng, 30_000, ALPHABETS["la"])
    body = random_words(rng, 300_000, ALPHABETS["el"])
    text = " ".join(prefix + body)
    first, second = identify(spark, model, text, text)
    assert first == second and first.lang == "el"


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    identical_docs = frame(spark, [("b", "same text"), ("a", "same text")], SCHEMA)
    assert identify(spark, LanguageModel.train(identical_docs), "same text") == [
        ("a", 1.0)
    ]
    with pytest.raises(ValueError, match="more than 1 languages"):
        LanguageModel.train(identical_docs, max_languages=1)


def test_handles_empty_input(spark, model):
    assert identify(spark, model) == []
    assert identify(spark, LanguageModel.train(frame(spark, [], SCHEMA)), "text") == [
        ("und", 0.0)
    ]
