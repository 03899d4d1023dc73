"""Tests for source mixing against a sequential weighted fair queuing reference."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from marketbars.llm import queries
from marketbars.llm.mixing import MixturePlan, assign_cyclic_weights
from marketbars.llm.running_totals import with_exclusive_prefix_sums
from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from tests.made_up import frame

SCHEMA = "doc_id BIGINT, source STRING, text STRING"
WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def expected_capped_targets(sizes: dict, weights: dict) -> dict:
    """Cap sources at three epochs and redistribute the budget until none exceeds the cap."""
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_prefix_sums_span_range_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    totals_df = with_exclusive_prefix_sums(
        spark.range(1000).repartition(5), ["id"], before=F.col("id")
    )
    assert_same_rows(totals_df, [(n, n * (n - 1) // 2) for n in range(1000)])


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "src10", "src2", "￮", "𝒳", None]
    docs_df = frame(spark, [(0, source, "") for source in sources * 2], SCHEMA)
    assert_same_rows(
        assign_cyclic_weights(docs_df, (1, 2, 3)),
        list(zip(sources, [1.0, 2.0, 3.0] * 3)),
    )


def test_mixture_matches_weighted_fair_queue_truncated_at_budget(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = Random(0)
    weights = {"hot": 1.0, "mid": 2.0, "small": 3.0, "tiny": 3.0, None: 2.0}
    sources = rng.choices(list(weights), [60, 20, 9, 1, 10], k=1500)
    rows = [(n, source, "w " * rng.randint(1, 40)) for n, source in enumerate(sources)]
    mix = MixturePlan.plan(
        frame(spark, rows, SCHEMA), frame(spark, weights.items(), WEIGHTS_SCHEMA)
    )

    queues, candidates = defaultdict(list), []
    for doc in mix.queued.orderBy("lot").collect():
        queues[doc.queue.source].append(doc)
    for source, queue in queues.items():
        end_offsets = accumulate(doc.size for doc in queue * 3)
        candidates += [
            (end / weights[source], source or "", doc)
            for end, doc in zip(end_offsets, queue * 3)
        ]
    sizes = {source: sum(doc.size for doc in queue) for source, queue in queues.items()}
    expected, position = [], 0
    for *_, doc in sorted(candidates):
        if position + doc.size > sum(sizes.values()):
            break
        expected.append((doc.doc_id, position))
        position += doc.size
    assert_same_rows(mix.documents().select("doc_id", "position"), expected)

    shares = mix.shares().collect()
    targets = expected_capped_targets(sizes, weights)
    sampled_sizes = Counter()
    for share in shares:
        sampled_sizes[share.source] += share.taken
    assert {share.source: share.target for share in shares} == pytest.approx(targets)
    assert (
        sampled_sizes == pytest.approx(targets, abs=60)
        and sampled_sizes["small"] == 3 * sizes["small"]
    )

    reordered_df = frame(spark, rows[::-1], SCHEMA).repartition(3)
    assert_same_rows(
        MixturePlan.plan(
            reordered_df, frame(spark, weights.items(), WEIGHTS_SCHEMA)
        ).shares(),
        shares,
    )


def test_sample_mixture_approximates_targets_without_python_udfs(
    spark, sample_dir, capsys
):
    shares_df = queries.source_mix(spark, sample_dir)
    shares_df.explain()
    assert "Python" not in capsys.readouterr().out
    aggregations = (F.sum("taken"), F.max("size"), F.max("n_draws"))
    per_source_df = shares_df.groupBy("source", "target").agg(*aggregations)
    for _, target, sampled_size, max_doc_size, max_draws in per_source_df.collect():
        assert abs(sampled_size - target) <= max_doc_size and max_draws <= 3


def test_handles_edge_case_rows_and_weights(spark):
    long_text = "w\xa0w\t" * 500_000
    rows = [
        (1, "a", None),
        (2, "a", " \n"),
        *[(None, "a", "x y")] * 2,
        (None, "a", "z z z"),
    ]
    rows += [(3, None, long_text), (4, "unweighted", "x"), (5, "negative", "x")]
    weights = [("a", 1.0), ("a", 1.0), (None, 1.0)]
    weights += [("negative", -1.0), ("absent", 9.0), ("a", None)]
    docs_df = with_conflicting_columns(frame(spark, rows, SCHEMA)).withColumn(
        "epoch", F.lit("old")
    )
    mix = MixturePlan.plan(
        docs_df, frame(spark, weights, WEIGHTS_SCHEMA), budget=600_000, max_epochs=2
    )
    assert_same_rows(
        mix.shares().select("doc_id", "size", "target", "taken"),
        [
            *[(n, 0, 10.0, 0) for n in (1, 2)],
            *[(None, size, 10.0, 2 * size) for size in (2, 3)],
            (3, 500_000, 599_990.0, 500_000),
            *[(n, 1, 0.0, 0) for n in (4, 5)],
        ],
    )
    sampled_df = mix.documents()
    assert sampled_df.columns == [*docs_df.columns, "position"]
    assert sorted(row.epoch for row in sampled_df.select("epoch").collect()) == [
        0,
        0,
        0,
        1,
        1,
    ]


def test_shuffles_document_text_only_once(spark, setting, plan_of):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    docs_df = spark.range(20).selectExpr(
        "id AS doc_id", "'a' AS source", "'word ' || id AS text"
    )
    plan_nodes = plan_of(
        MixturePlan.plan(docs_df, assign_cyclic_weights(docs_df, [1])).documents()
    ).split("\n\n")
    assert sum(") Exchange\n" in node and "row#" in node for node in plan_nodes) == 1


def test_handles_empty_input(spark):
    docs_df = frame(spark, [], SCHEMA)
    mix = MixturePlan.plan(docs_df, assign_cyclic_weights(docs_df, (1,)))
    assert mix.shares().collect() == mix.documents().collect() == []
