"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from marketbars.llm import near_duplicates, queries
from marketbars.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from marketbars.llm.sketching import (
    EMPTY_BIN,
    LSHBanding,
    compute_parity_bitmaps,
    compute_similarity_sketches,
)
from marketbars.llm.words import shingle_texts
from marketbars.operators import joins
from marketbars.runtime import GROUP_ROWS_SETTING
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    connected_components,
    text_frame,
    with_conflicting_columns,
    random_words,
)
from tests.made_up import frame


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    edited = list(words)
    for index, word in zip(
        rng.sample(range(len(words)), n_edits), random_words(rng, n_edits)
    ):
        edited[index] = word
    return edited


def brute_force_duplicate_groups(
    texts: list[list[str]], threshold_pct: int
) -> list[tuple]:
    shingle_sets = [
        {tuple(text[n : n + 5]) for n in range(max(len(text) - 4, 1))} for text in texts
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    component_ids = connected_components(range(len(shingle_sets)), edges)
    return [
        (n, len(shingle_sets[n]), root, n == root) for n, root in component_ids.items()
    ]


def overlapping_sets(n_pairs: int, common: int, own: int):
    def build_text(pair_id: int, side: str) -> str:
        return " ".join(
            f"{pair_id}.{n}{side * (n >= common)}" for n in range(common + own)
        )

    return shingle_texts(
        pa.array([build_text(n, side) for n in range(n_pairs) for side in "ab"]), 1
    )


@pytest.mark.parametrize(("common", "own"), [(1, 1), (8, 1), (800, 100)])
def test_sketches_are_dense_and_estimate_jaccard_similarity(common, own):
    sketches = compute_similarity_sketches(overlapping_sets(300, common, own), 128)
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    similarity = common / (common + 2 * own)
    assert (sketches != EMPTY_BIN).all()
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    assert estimates.var() < 1.15 * similarity * (1 - similarity) / 128


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.8, 0.85, 1.0])
def test_lsh_banding_bounds_false_negative_rate(threshold):
    n_bands, rows_per_band = LSHBanding.for_threshold(threshold, 1e-6)
    assert (1 - threshold**rows_per_band) ** n_bands <= 1e-6


def test_pairs_at_threshold_share_bucket_and_pass_bitmap_filter():
    shingle_sets = overlapping_sets(2000, common=80, own=10)
    buckets = LSHBanding.for_threshold(0.8, 1e-6).buckets(shingle_sets)
    bitmaps = compute_parity_bitmaps(shingle_sets)
    assert (buckets[::2] == buckets[1::2]).any(axis=1).all()
    assert (
        np.bitwise_count((bitmaps[::2] ^ bitmaps[1::2]).view(np.uint64))
        .sum(axis=1)
        .max()
        == 20
    )


def test_skewed_buckets_match_brute_force_without_broadcast(
    spark, setting, monkeypatch
):
    setting(GROUP_ROWS_SETTING, 50)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(near_duplicates, "_ROWS_PER_SALT", 20)
    rng = Random(0)
    edit_tree = [random_words(rng, 150)]
    base_text = random_words(rng, 150)
    shared_prefix = random_words(rng, 90)
    for _ in range(200):
        edit_tree.append(
            apply_random_edits(rng, rng.choice(edit_tree), rng.randint(0, 3))
        )
    texts = edit_tree + [
        apply_random_edits(rng, base_text, rng.randint(1, 3)) for _ in range(150)
    ]
    texts += [shared_prefix + random_words(rng, rng.randint(2, 40)) for _ in range(150)]
    # Sharing 17 of 20 shingles meets the 0.85 threshold exactly; 16 of 19 falls just below it.
    at_threshold = random_words(rng, 24)
    below_threshold = random_words(rng, 23)
    texts += [at_threshold, at_threshold[:21], below_threshold, below_threshold[:20]]
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        text_frame(spark, map(" ".join, texts)), SimilarityConfig(0.85)
    )
    assert_same_rows(groups_df, brute_force_duplicate_groups(texts, 85))


def test_large_buckets_need_about_one_comparison_per_document(spark, monkeypatch):
    original_verify = near_duplicates._verify
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    rng = Random(1)
    base_text = random_words(rng, 200)
    shared_prefix = random_words(rng, 100)
    texts = [apply_random_edits(rng, base_text, 1) for _ in range(1500)] + [
        base_text
    ] * 1500
    texts += [shared_prefix + random_words(rng, 30) for _ in range(1500)]
    groups_df = near_duplicate_groups(text_frame(spark, map(" ".join, texts)))
    assert groups_df.selectExpr(
        "count_if(kept)", "count_if(component_id = 0)"
    ).first() == (1501, 3000)
    assert sum(pair_counts) <= 3100


def test_handles_edge_case_rows(spark):
    rng = Random(2)
    long_text = random_words(rng, 250_000)
    rows = [
        *enumerate(
            [None, None, "", " \n", "One two", "ONE\ttwo ", "two one", "É", "é"]
        ),
        (9, "x " * 1000),
        (10, "x x x x x"),
        (11, " ".join(long_text)),
        (12, " ".join(apply_random_edits(rng, long_text, 100))),
        (13, " ".join(long_text[:150_000] + random_words(rng, 100_000))),
        *[(14, "a b c d e f")] * 2,
        (14, "one two"),
        (None, "one two"),
    ]
    docs_df = with_conflicting_columns(frame(spark, rows, DOCS_SCHEMA))
    shingle_counts = [0, 0, 0, 0, 1, 1, 1, 1, 1, 1, 1, 249_996, 249_996, 249_996, 2]
    component_ids = [0, 1, 2, 3, 4, 4, 6, 7, 8, 9, 9, 11, 11, 13, 14]
    expected = [
        (n, shingle_counts[n], root, n == root) for n, root in enumerate(component_ids)
    ]
    assert_same_rows(near_duplicate_groups(docs_df), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = [
        (3, "a b"),
        (1, "A B"),
        (1, "A B"),
        (2, None),
        (4, "c"),
        (4, "c d"),
        (None, "a b"),
    ]
    docs_df = with_conflicting_columns(frame(spark, rows, DOCS_SCHEMA))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [rows[1], rows[3], rows[5], rows[6]]
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert near_duplicate_groups(text_frame(spark, [])).collect() == []
    with pytest.raises(ValueError, match="out of range"):
        SimilarityConfig(threshold=85)
