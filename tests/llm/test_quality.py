"""Tests for the quality classifier: boosted trees, features, held-out accuracy and edge cases."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketbars.llm import queries
from marketbars.llm.boosting import BoostedTrees
from marketbars.llm.quality import QualityModel, compute_text_statistics
from tests.compare import assert_same_rows
from tests.llm.corpus import random_prose, text_frame, with_conflicting_columns
from tests.made_up import frame

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def score_texts(spark, model: QualityModel, *texts: str | None) -> list[float]:
    docs_df = with_conflicting_columns(text_frame(spark, texts))
    return [
        score
        for _, score in sorted(docs_df.select("doc_id", model.score("text")).collect())
    ]


def test_trees_learn_xor_and_vectorized_predictions_match_traversal():
    samples = np.random.default_rng(0).standard_normal((3000, 4))
    labels = ((samples[:, 0] > 0.3) != (samples[:, 1] > -0.2)).astype(int)
    trees = BoostedTrees.fit(samples[:2000], labels[:2000])
    assert ((trees.chances(samples[2000:]) > 0.5) == labels[2000:]).mean() > 0.97

    for sample, probability in zip(samples[:20], trees.chances(samples[:20])):
        margin = trees.bias
        for features, thresholds, leaves in zip(
            trees.features, trees.thresholds, trees.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_text_statistics_match_expected_values():
    stats = compute_text_statistics(pa.array(["go", "Go go GO!\n\nto 42.\nto 42.", ""]))
    expected = {
        "n_words": 7,
        "n_lines": 3,
        "upper_case": 3 / 24,
        "symbols": 1 / 24,
        "words_said_twice": 1 / 7,
        "repeated_1grams": 3 / 7,
        "repeated_lines": 1 / 3,
        "finished_lines": 2 / 3,
    }
    assert {name: stats[name][1] for name in expected} == pytest.approx(expected)
    assert {values[2] for values in stats.values()} == {0}


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, folder):
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    scored_df = queries.document_quality(spark, sample_dir)
    held_out_rows = scored_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted == row.quality for row in held_out_rows]) > 0.93

    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{folder}/labels.parquet"
    )
    docs_df = queries.read_corpus_table(spark, sample_dir, "documents")
    docs_df.select("doc_id", "text").repartition(3).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert_same_rows(queries.document_quality(spark, folder), scored_df)


def test_training_and_scoring_handle_edge_case_rows(spark):
    rng = Random(0)
    clean_texts = [random_prose(rng, rng.randint(20, 400)) for _ in range(60)]
    spam_texts = [
        random_prose(rng, 12) + " spam" * rng.randint(50, 400) for _ in range(30)
    ]
    docs_df = text_frame(spark, [*clean_texts, *spam_texts, None, ""])
    labels = [(n, int(n < 60)) for n in range(92)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (500, 1),
    ]
    model = QualityModel.train(
        with_conflicting_columns(docs_df.union(docs_df)),
        frame(spark, labels, LABELS_SCHEMA),
    )

    trailing_spam = random_prose(rng, 5000) + " spam" * 500_000
    clean_score, spam_score, null_score, empty_score = score_texts(
        spark, model, random_prose(rng, 99), trailing_spam, None, ""
    )
    assert spam_score < 0.3 < 0.9 < clean_score and 0 <= null_score == empty_score <= 1


def test_training_size_is_capped_and_untrained_score_is_neutral(spark, monkeypatch):
    original_fit, train_sizes = BoostedTrees.fit, []
    monkeypatch.setattr(
        BoostedTrees,
        "fit",
        lambda x, *args: train_sizes.append(len(x)) or original_fit(x, *args),
    )
    labels_df = frame(spark, [(n, n % 2) for n in range(50)], LABELS_SCHEMA)
    QualityModel.train(text_frame(spark, ["a"] * 50), labels_df, max_examples=20)
    untrained_model = QualityModel.train(
        text_frame(spark, []), frame(spark, [], LABELS_SCHEMA)
    )
    monkeypatch.undo()
    assert train_sizes == [20, 0]
    assert (
        score_texts(spark, untrained_model, "any text"),
        score_texts(spark, untrained_model),
    ) == ([0.5], [])
