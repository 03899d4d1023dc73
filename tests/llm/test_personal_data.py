"""Tests for PII detection and masking. All addresses, numbers and logins are synthetic."""

import hashlib
import re
from random import Random

import pyarrow as pa
import pytest

from marketbars.llm import queries
from marketbars.llm.anchors import STRICT_KINDS
from marketbars.llm.personal_data import (
    find_spans,
    mask_personal_data,
    detect_pii_spans,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import text_frame, with_conflicting_columns
from tests.made_up import frame


def find_spans_by_regex(text: str) -> list[tuple]:
    """Return reference spans for the strict PII kinds, using one regex scan per kind."""

    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value: str) -> bool:
        luhn_terms = (
            d * (1 + n % 2) for n, d in enumerate(reversed(extract_digits(value)))
        )
        return (
            16 <= len(extract_digits(value)) <= 19
            and sum(d // 10 + d % 10 for d in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_pii_values(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end]) for kind, start, end in find_spans(pa.array([text]))[0]
    ]


def test_parsers_match_regex_reference_on_fuzzed_text():
    rng = Random(0)
    fragments = [
        *"@@..++--  ()_%:aZé𝒳İ٣019",
        "255",
        "256",
        "007",
        "1.2.",
        "a@b.c",
        "+49 30 ",
        "4111",
    ]
    fragments += ["4111111111111111", "4111-1111 1111-1111", "123456"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(20_000)
    ]
    expected = [find_spans_by_regex(text) for text in texts]
    strict_spans = [
        [s for s in spans if s[0] in STRICT_KINDS]
        for spans in find_spans(pa.array(texts))
    ]
    assert strict_spans == expected
    assert {kind for spans in expected for kind, *_ in spans} == set(STRICT_KINDS)


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        (
            "ask kim [AT] example [dot] org now",
            "other_email",
            "kim [AT] example [dot] org",
        ),
        ("mailto:kim%40example.org?x", "other_email", "kim%40example.org"),
        ("from 2001:DB8::8a2e:7334: up", "other_ip", "2001:DB8::8a2e:7334"),
        ("pay 3782 822463 10005.", "other_card", "3782 822463 10005"),
        ("4111 1111 1111 1111 12 27", "other_card", "4111 1111 1111 1111"),
        ("+1 (202) 555-0100 123456", "other_phone", "+1 (202) 555-0100"),
        ("Phone number: (202) 555-0100.", "other_phone", "(202) 555-0100"),
        ("tel:2025550100", "other_phone", "2025550100"),
        ("ftp://kim:letmein@host/", "login", "kim:letmein"),
        (
            "IBAN GB82 WEST 1234 5698 7654 32 and so",
            "iban",
            "GB82 WEST 1234 5698 7654 32",
        ),
        ("Account no. 12-345678, please", "account", "12-345678"),
        ("her SSN is 123-45-6789", "ssn", "123-45-6789"),
        ("at 12b Old Mill Road, then left", "address", "12b Old Mill Road"),
    ],
)
def test_detects_additional_pii_kinds_from_context_and_format(text, kind, value):
    assert detect_pii_values(text) == [(kind, value)]


@pytest.mark.parametrize(
    "text",
    [
        "kim@localhost, @kim and 1.2.3.456 at 12:30:45 in std::add",
        "4111111111111112 was counted in 2001 2002 2003 2004 2005",
        "IBAN GB83 WEST 1234 5698 7654 32, SSN 000-45-6789, hotel 1234567",
        "an account of 1234567 things, 2 miles down the road, 3 new streets, +1 234",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert detect_pii_values(text) == []


@pytest.mark.parametrize(
    "unit", ["a", "@", "a@", "9", "1.", "1 ", "+1", "a:", "://a", "a%40", "tel "]
)
def test_detects_pii_after_pathological_prefix_in_linear_time(unit):
    assert detect_pii_values(unit * 60_000 + " ; kim@example.org")[0] == (
        "email",
        "kim@example.org",
    )


def test_sample_report_matches_regex_reference(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents").collect()
    expected = []
    for doc in docs:
        spans = find_spans_by_regex(doc.text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in STRICT_KINDS)
        expected.append(
            (doc.doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert_same_rows(
        queries.personal_data_report(spark, sample_dir).drop("spans"), expected
    )


def test_masking_replaces_pii_and_preserves_clean_rows(spark):
    clean_rows = [(1, None, 7), (2, "", None), (None, "nothing here", 99)]
    rows = clean_rows + [(3, "é kim@10.0.0.1 or +49 30 1234567!", None)] * 2
    docs_df = with_conflicting_columns(
        frame(spark, rows, "doc_id BIGINT, text STRING, n_chars BIGINT")
    )
    masked_df = mask_personal_data(docs_df)
    assert masked_df.dtypes == docs_df.dtypes
    expected = clean_rows + [(3, "é [EMAIL] or [PHONE]!", 21)] * 2
    assert_same_rows(masked_df.select("doc_id", "text", "n_chars"), expected)


def test_handles_null_text_invalid_utf8_and_empty_input(spark):
    texts_df = spark.sql(
        "VALUES (1, NULL), (2, CAST(X'FF20' AS STRING) || '1.2.3.4') AS (n, text)"
    )
    actual = sorted(texts_df.select("n", detect_pii_spans("text")).collect())
    assert actual == [(1, []), (2, [("ip", 2, 9)])]
    assert mask_personal_data(text_frame(spark, [])).collect() == []
