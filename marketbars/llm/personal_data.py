"""Detect and mask personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, digits, URL schemes and context keywords. A
small parser for each anchor expands it to the boundaries of a value and validates that value. Each
parser resumes from its last offset, so the running time is linear in the text length for any input.
"""

from collections import defaultdict

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.anchors import ANCHORS, KINDS, Span
from marketbars.llm.batches import make_text_udf

_SPAN_FIELDS = (("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()))


def detect_pii_spans(text: Column | str) -> Column:
    """Return the PII spans in a text as an array of (``kind``, ``start``, ``end``) structs.

    Offsets are in code points and the end is exclusive. Spans are sorted by kind, in
    ``anchors.KINDS`` order, and then by start. Spans of different kinds may overlap. A null or
    empty text has no spans.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(find_spans(texts), pa.list_(pa.struct(_SPAN_FIELDS)))

    return make_text_udf(
        detect_batch, "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
    )(text)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace PII in the ``text`` column with tags such as ``[EMAIL]``.

    Overlapping spans are merged and take the first span's tag. All columns and rows are preserved,
    including duplicates. Rows without PII, including null or empty texts, are unchanged. In masked
    rows, ``n_chars`` is recomputed if the column exists. Empty input produces empty output.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, find_spans(texts))
        masked = [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ]
        return pa.array(masked, pa.string())

    masked_text = make_text_udf(mask_batch, "STRING")("text")
    updates = {"text": F.coalesce(masked_text, "text")}
    if "n_chars" in docs.columns:
        length = F.length(masked_text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.coalesce(length, "n_chars")
    return docs.withColumns(updates)


def find_spans(texts: pa.Array) -> list[list[Span]]:
    """Return the PII spans of each text, sorted as described in ``detect_pii_spans``."""
    automaton = ahocorasick.Automaton()
    for parser, anchors in ANCHORS.items():
        for anchor in anchors:
            automaton.add_word(
                anchor, [*automaton.get(anchor, []), (parser, len(anchor))]
            )
    automaton.make_automaton()

    spans_per_text = []
    for text in pc.ascii_lower(texts).to_pylist():
        spans, parser_offsets = set(), defaultdict(int)
        for last_index, parsers in automaton.iter(text):
            for parser, length in parsers:
                start = last_index + 1 - length
                min_start = parser_offsets[parser]
                if start >= min_start:
                    parser_offsets[parser], new_spans = parser(
                        text, start, last_index + 1, min_start
                    )
                    spans.update(new_spans)
        spans_per_text.append(
            sorted(spans, key=lambda span: (KINDS.index(span[0]), span))
        )
    return spans_per_text


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.removeprefix('other_').upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
