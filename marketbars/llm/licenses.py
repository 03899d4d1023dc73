"""License detection using digests of canonicalized text.

Texts are canonicalized to ignore case, punctuation, layout, copyright lines, holder names and
spelling variants. Their digests are then joined with those of known license texts and notices.
Only a whole text, paragraph or line can match, so a sentence that merely mentions or denies a
license is not reported. Uses only built-in DataFrame functions.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.known_licenses import (
    EQUIVALENT_SPELLINGS,
    COPYRIGHT_HOLDER_DELIMITERS,
    known_licenses,
)
from marketbars.operators.columns import with_columns_no_pushdown
from marketbars.operators.joins import join_lookup

# Matches a copyright line, up to any "all rights reserved". Requiring a symbol, year or placeholder
# distinguishes it from a wrapped license line that happens to start with "copyright". The first
# line of a text is exempt from this requirement.
_COPYRIGHT_LINE_PATTERN = (
    r"(?md)^(?:\A[^\p{L}\p{N}]*+copyright\h|"
    r"[^\p{L}\p{N}\n(©]*+(?:copyright\h*+(?:\(c\)|[©\d\[<{:])|©|\(c\)\h*+(?:\d|copyright)))"
    r".*?(?=all rights reserved|$)"
)
_MAX_HOLDER_LENGTH = 120


def canonicalize_lines(text: Column | str) -> Column:
    """Normalize text to lowercase alphanumeric lines with canonical spellings and no holder names."""
    lines = _replace_with_prefilter(F.lower(text), r"\r\n?", "\n", cues=["\r"])
    lines = _replace_with_prefilter(
        lines, _COPYRIGHT_LINE_PATTERN, "", cues=["copyright", "©", "(c)"]
    )
    lines = _replace_with_prefilter(lines, "&", "and", cues=["&"])
    for before, after in COPYRIGHT_HOLDER_DELIMITERS.items():
        holder_pattern = f"(?s){before} .{{1,{_MAX_HOLDER_LENGTH}}}?{after}".replace(
            " ", r"\W++"
        )
        longest_word = max(before.split(), key=len)
        lines = _replace_with_prefilter(
            lines, holder_pattern, f"{before} the holder {after}", cues=[longest_word]
        )
    # Normalize the article, or "under a GPL" would match "under AGPL" once spaces are removed.
    lines = _replace_with_prefilter(
        lines, r"(under\s+)an?(?=\s)", "$1the", cues=["under"]
    )
    lines = F.regexp_replace(lines, r"[^\p{L}\p{N}\n]+", "")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        lines = _replace_with_prefilter(lines, variant, canonical, cues=[variant])
    return lines


def compute_license_digests(reference_licenses: DataFrame) -> DataFrame:
    """Return the ``licenses`` for each canonical ``digest``, given rows of ``license`` and ``text``.

    If the input has a ``digest`` column, a row may supply a precomputed digest instead of text.
    """
    units = reference_licenses.select(
        "license", _remove_newlines(canonicalize_lines("text")).alias("unit")
    )
    digests = units.filter("unit != ''").select(
        "license", F.sha2("unit", 256).alias("digest")
    )
    if "digest" in reference_licenses.columns:
        digests = digests.union(
            reference_licenses.select("license", "digest").dropna(subset="digest")
        )
    return digests.groupBy("digest").agg(
        F.sort_array(F.collect_set("license")).alias("licenses")
    )


def find_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Return one row per ``doc_id`` and ``license``, with the widest match's ``scope`` and ``digest``.

    The scope is the entire ``text``, a ``paragraph`` or a ``line``. ``known`` holds reference rows
    of ``license`` and ``text`` and defaults to ``known_licenses``; a text listed under two licenses
    matches both. Texts are never truncated. Null texts, empty texts and empty tables produce no
    matches. Rows with the same id, including null, are reported together. Other columns are
    ignored.
    """
    digests = compute_license_digests(
        known_licenses(docs.sparkSession) if known is None else known
    )
    texts = with_columns_no_pushdown(
        docs.select("doc_id", "text"),
        {"lines": canonicalize_lines("text")},
        drop=["text"],
    )
    scopes = {
        "text": F.array("lines"),
        "paragraph": F.split("lines", r"\n{2,}"),
        "line": F.split("lines", r"\n"),
    }
    units_by_scope = texts.select(
        "doc_id", F.posexplode(F.array(*scopes.values())).alias("depth", "units")
    )
    units = units_by_scope.select("doc_id", "depth", F.explode("units").alias("unit"))
    unit_digests = with_columns_no_pushdown(
        units, {"digest": F.sha2(_remove_newlines("unit"), 256)}, drop=["unit"]
    )

    matches = join_lookup(unit_digests, digests, ["digest"]).withColumn(
        "license", F.explode("licenses")
    )
    widest_matches = matches.groupBy("doc_id", "license").agg(
        F.min(F.struct("depth", "digest")).alias("at")
    )
    scope = F.lit(list(scopes))[F.col("at.depth")].alias("scope")
    return widest_matches.select("doc_id", "license", scope, "at.digest")


def _replace_with_prefilter(
    text: Column, pattern: str, replacement: str, cues: Sequence[str]
) -> Column:
    """Replace a regex after a cheap substring check. Every match must contain one of the ``cues``."""

    def replace_if_has_cue(value: Column) -> Column:
        has_cue = reduce(or_, map(value.contains, cues))
        return F.when(has_cue, F.regexp_replace(value, pattern, replacement)).otherwise(
            value
        )

    # Wrap the text in an array so it is evaluated once, however often it is referenced.
    return F.transform(F.array(text), replace_if_has_cue)[0]


def _remove_newlines(lines: Column | str) -> Column:
    return F.replace(lines, F.lit("\n"), F.lit(""))
