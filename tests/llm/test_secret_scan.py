"""Tests for secret scanning. All keys and passwords are synthetic; most are randomly generated."""

import re
import string
from random import Random

import pytest

from marketbars.llm.secret_scan import (
    PROGRAMMING_WORDS,
    SecretFilter,
    find_common_words,
    find_candidates,
    build_finding_features,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import random_prose, text_frame, with_conflicting_columns
from tests.made_up import frame

DOCS_SCHEMA = "doc_id BIGINT, path STRING, text STRING"
FINDINGS_SCHEMA = (
    "path STRING, before STRING, candidate STRING, after STRING, is_secret BOOLEAN"
)


def labelled_findings(rng: Random, count: int) -> list[tuple]:
    """Generate findings where value formats occur with both labels, so context and path matter."""

    def generate_finding() -> tuple:
        length = rng.randint(16, 40)
        hex_token = "".join(rng.choices("0123456789abcdef", k=length))
        alnum_token = "".join(
            rng.choices(string.ascii_letters + string.digits, k=length)
        )
        identifier = "".join(word.title() for word in rng.sample(PROGRAMMING_WORDS, 5))
        path, prefix, value, is_secret = rng.choice(
            [
                ("app/main.py", "password=", hex_token, True),
                ("app/main.py", 'api_key = "', alnum_token, True),
                ("app/main.py", "commit ", hex_token, False),
                ("app/main.py", 'api_key = "', identifier, False),
                ("tests/fixtures.py", 'api_key = "', alnum_token, False),
            ]
        )
        return (
            path,
            f"{random_prose(rng, 3)} {prefix}",
            value,
            f" {random_prose(rng, 3)}",
            is_secret,
        )

    return [generate_finding() for _ in range(count)]


@pytest.fixture(scope="module")
def secret_filter(spark) -> SecretFilter:
    rows = labelled_findings(Random(0), 600)
    rows += [rows[0], (None, None, "changeme", None, False)]
    rows += [(None,) * 5, ("a", "b", "c", "d", None)]
    return SecretFilter.train(
        with_conflicting_columns(frame(spark, rows, FINDINGS_SCHEMA))
    )


def test_candidates_include_offsets_and_context(spark):
    text = "é𝒳 pwd: 'hunter2!' see https://a.example "
    text += "AWS_SECRET_ACCESS_KEY=abc123 QUJDREVGR0hJSktMTQ== ."
    candidates = (
        find_candidates(frame(spark, [(1, "a", text)], DOCS_SCHEMA))
        .orderBy("start")
        .collect()
    )
    expected = ["hunter2!", "AWS_SECRET_ACCESS_KEY", "abc123", "QUJDREVGR0hJSktMTQ=="]
    assert [row.candidate for row in candidates] == expected
    assert [text[row.start : row.end] for row in candidates] == expected
    for row in candidates:
        assert text[: row.start].endswith(row.before) and text[row.end :].startswith(
            row.after
        )
    assert (candidates[2].before, candidates[3].after) == (
        "AWS_SECRET_ACCESS_KEY=",
        " .",
    )


def test_features_match_expected_values(spark):
    finding_df = frame(
        spark,
        [("docs/a.md", "db_password = ", "getUser42xx", None, None)],
        FINDINGS_SCHEMA,
    )
    features = (
        finding_df.withColumns(build_finding_features(["get", "use", "user"]))
        .first()
        .asDict()
    )
    expected = {
        "length": 11,
        "letter_digit_transitions": 2 / 11,
        "case_transitions": 1 / 11,
        "repeat_transitions": 1 / 11,
        "dictionary_coverage": 7 / 11,
        "in_harmless_path": True,
        "is_assigned": True,
        "follows_secret_word": True,
        "follows_harmless_word": False,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_classifies_held_out_findings_accurately(spark, secret_filter):
    held_out_df = frame(spark, labelled_findings(Random(1), 400), FINDINGS_SCHEMA)
    held_out_df = held_out_df.withColumn("truth", held_out_df.is_secret)
    predictions_df = secret_filter.judge(with_conflicting_columns(held_out_df))
    assert (
        predictions_df.where("is_secret = truth AND features = 'features'").count()
        >= 392
    )


def test_scans_edge_case_rows_without_python_udfs(spark, secret_filter, capsys):
    digest = "9f3b1c7e5a2d4f6081b3c5d7"
    rows = [(1, "a", None), (2, None, ""), (3, "a", f"commit {digest}")]
    rows += [(None, None, f"password={digest}")] * 2
    rows += [
        (4, "a", "word " * 400_000 + f"password={digest}"),
        (5, "tests/a", "A" * 100_000),
    ]
    findings_df = secret_filter.scan(
        with_conflicting_columns(frame(spark, rows, DOCS_SCHEMA))
    )
    findings_df.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)
    expected = [(3, 7, 31, False), (None, 9, 33, True)]
    expected += [(4, 2_000_009, 2_000_033, True), (5, 0, 100_000, False)]
    assert_same_rows(
        findings_df.select("doc_id", "start", "end", "is_secret"), expected
    )
    assert secret_filter.scan(frame(spark, [], DOCS_SCHEMA)).collect() == []


def test_untrained_filter_flags_all_candidates_as_secrets(spark):
    untrained_filter = SecretFilter.train(frame(spark, [], FINDINGS_SCHEMA))
    findings_df = untrained_filter.scan(
        frame(spark, [(1, "a", "name=harmless")], DOCS_SCHEMA)
    )
    assert findings_df.collect() == [(1, "a", 5, 13, 1.0, True)]


def test_common_words_break_ties_alphabetically(spark):
    docs_df = text_frame(spark, ["Tide tide boat, at sea", None, "air"])
    assert find_common_words(docs_df, 3) == ["tide", "air", "boat"]
