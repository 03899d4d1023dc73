"""End-to-end corpus pipeline tests on known cases. All texts and addresses are synthetic."""

from random import Random

import pytest

import corpus_pipeline
from marketbars.llm.queries import read_corpus_table
from marketbars.runtime import materialize
from tests.llm.corpus import random_prose, with_conflicting_columns
from tests.made_up import frame

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT",
    "benchmark": "item_id BIGINT, text STRING",
}
CLEAN = set(range(100))
JUNK = set(range(100, 140))
COPY, NEAR_COPY, LEAK, PERSONAL, LONG, NULL, EMPTY = range(140, 147)


def write_tables(spark, folder: str, **rows_by_table: list) -> None:
    for name, schema in SCHEMAS.items():
        frame(spark, rows_by_table.get(name, []), schema).write.parquet(
            f"{folder}/{name}.parquet"
        )


@pytest.fixture
def planted_dir(spark, folder) -> str:
    rng = Random(0)
    benchmark_text = random_prose(rng, 24)
    texts = [random_prose(rng, rng.randint(120, 300)) for _ in CLEAN]
    texts += [random_prose(rng, 12) + " BUY!!" * rng.randint(30, 300) for _ in JUNK]
    texts += [
        texts[0],
        f"{texts[1]} Fin.",
        f"{random_prose(rng, 120)} {benchmark_text}",
    ]
    texts += [
        f"{random_prose(rng, 120)} Ask kim@example.org.",
        random_prose(rng, 200_000),
        None,
        "",
    ]
    sources = ["a", "b", None]
    docs = [
        (n, text, None, sources[n % 3], len(text or "")) for n, text in enumerate(texts)
    ]
    docs += [docs[2], (None, random_prose(rng, 150), None, "a", None)]
    labels = [(n, int(n in CLEAN)) for n in range(0, 140, 2)]
    write_tables(
        spark,
        folder,
        documents=docs,
        labels=labels,
        benchmark=[(1, benchmark_text), (2, None)],
    )
    return folder


def test_each_stage_applies_only_expected_changes(spark, planted_dir):
    input_df = docs_df = with_conflicting_columns(
        read_corpus_table(spark, planted_dir, "documents")
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, planted_dir))
        assert docs_df.dtypes[: len(input_df.columns)] == input_df.dtypes
        outputs[name] = [
            row for row in docs_df.collect() if row.doc_id not in (NULL, EMPTY)
        ]

    def get_doc_ids(stage_name: str) -> set:
        return {row.doc_id for row in outputs[stage_name]}

    retained_ids = CLEAN | {PERSONAL, LONG, None}
    assert get_doc_ids("quality") == retained_ids | {COPY, NEAR_COPY, LEAK}
    assert get_doc_ids("near_duplicates") == retained_ids | {LEAK}
    assert get_doc_ids("decontamination") == retained_ids and len(
        outputs["personal_data"]
    ) == len(retained_ids)
    (masked_row,) = (
        row for row in outputs["personal_data"] if row not in outputs["decontamination"]
    )
    assert masked_row.text.endswith("Ask [EMAIL].") and masked_row.n_chars == len(
        masked_row.text
    )

    assert {row.text for row in outputs["mixing"]} <= {
        row.text for row in outputs["personal_data"]
    }
    assert {row.epoch for row in outputs["mixing"] if row.source != "a"} == {0, 1, 2}
    position = 0
    for row in sorted(outputs["mixing"], key=lambda row: row.position):
        assert row.position == position
        position += len(row.text.split())
    assert position <= sum(len(row.text.split()) for row in outputs["personal_data"])


def test_cli_writes_empty_mixture_for_empty_input(spark, folder, monkeypatch):
    write_tables(spark, folder)
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", folder, f"{folder}/mix"])
    corpus_pipeline.main()
    mixed_df = spark.read.parquet(f"{folder}/mix")
    assert mixed_df.collect() == [] and mixed_df.columns[-2:] == ["epoch", "position"]
