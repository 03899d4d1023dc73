"""Secret scanning for text, with a random forest to filter out false positives.

A high-recall regex extracts candidates: every long token and every assigned value. Most are
benign words, checksums and placeholders. A random forest trained on labelled findings classifies
them by length, character transitions, dictionary coverage, path and surrounding words.
Everything runs in the JVM, on DataFrames.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.runtime import materialize

FINDING_COLUMNS = ("path", "before", "candidate", "after")
_CONTEXT_CHARS = 40

_ASSIGNMENT_PATTERN = r"""[=:][ \t]{0,3}+["']?+"""
_ASSIGNED_VALUE_PATTERN = rf"""{_ASSIGNMENT_PATTERN}(?!//)[^\s"',;&]{{6,}}+"""
# Equals signs are part of a token only as trailing padding, not when a value follows them.
_LONG_TOKEN_PATTERN = r"""[A-Za-z0-9+/_-]{16,}+(?:={1,2}+(?!["']?[^\s"',;]))?"""
_CANDIDATE_PATTERN = f"{_ASSIGNED_VALUE_PATTERN}|{_LONG_TOKEN_PATTERN}"

# Key and token prefixes of some widely used services.
_KEY_PREFIX_PATTERN = (
    r"^(?:A[KS]IA|AIza|gh[opsu]_|github_pat_|glpat-|xox[abp]-|[sr]k_live_|sk-|eyJ)"
)
_SECRET_WORDS_PATTERN = r"auth|bearer|credential|key|passw|private|pwd|secret|token"
_BENIGN_WORDS_PATTERN = (
    r"checksum|commit|digest|etag|hash|md5|order|revision|sha|uuid|version|\bid\b|_id"
)
_PLACEHOLDER_PATTERN = (
    r"change|dummy|example|fake|placeholder|redacted|sample|your|xxxx|\*{4}|[<{]"
)
_BENIGN_PATH_PATTERN = r"test|example|sample|fixture|docs?/|\.md$|\.lock$"
_CONFIG_PATH_PATTERN = (
    r"\.env|config|credential|secret|settings|\.(?:ya?ml|ini|properties|pem)$"
)

# Words common in identifiers. Extend with corpus-specific words from ``find_common_words``.
PROGRAMMING_WORDS = tuple(
    "abstract access account action add admin api application array auth base buffer build cache "
    "change check class client code config connection content context controller create data "
    "database default delete element env error event example exception factory field file filter "
    "format function get group handler header here index input instance interface item key length "
    "list load local main manager map message method model name new node number object option "
    "output page password path private process property provider public query read request "
    "resource response result secret server service session set settings source start state "
    "stream string system table task test text time token type update user util value view write "
    "your".split()
)


def find_common_words(docs: DataFrame, n_words: int = 500) -> list[str]:
    """Return the most frequent words of 3 to 12 ASCII letters, breaking ties alphabetically."""
    matches = F.regexp_extract_all("text", F.lit(r"[A-Za-z]{3,}+"), 0)
    words = docs.select(F.explode(matches).alias("word")).filter(F.length("word") <= 12)
    counts = words.groupBy(F.lower("word").alias("word")).count()
    return [row.word for row in counts.orderBy(F.desc("count"), "word").take(n_words)]


def find_candidates(docs: DataFrame) -> DataFrame:
    """Extract candidate secrets from the ``text`` column.

    Each row has the document's ``doc_id`` and ``path``, the ``start`` and ``end`` offsets in code
    points, the ``candidate``, and the context ``before`` and ``after`` it. Null or empty text
    yields no candidates. Documents are deduplicated by id, path and text.
    """
    matches = F.regexp_extract_all("text", F.lit(_CANDIDATE_PATTERN), 0).alias("match")
    gaps = F.split("text", _CANDIDATE_PATTERN).alias("gap")
    segments = F.posexplode(F.arrays_zip(gaps, matches)).alias("place", "piece")
    doc_key = ("doc_id", "path", "text_hash")
    exploded = docs.select(
        "doc_id", "path", F.xxhash64("text").alias("text_hash"), segments
    )

    # Trim the gaps between matches so only their ends are shuffled. No match follows the last gap.
    gap = F.col("piece.gap")
    match = F.col("piece.match")
    context_chars = F.lit(_CONTEXT_CHARS)
    assignment_prefix = F.regexp_extract(match, f"^{_ASSIGNMENT_PATTERN}", 0)
    trimmed = exploded.filter(match.isNotNull() | (F.col("place") > 0)).select(
        *doc_key,
        "place",
        (F.length(gap) + F.length(match)).alias("length"),
        F.left(F.concat_ws("", gap, match), context_chars).alias("head"),
        F.right(F.concat(gap, assignment_prefix), context_chars).alias("lead"),
        F.substr(match, F.length(assignment_prefix) + 1).alias("candidate"),
    )
    doc_window = Window.partitionBy(*doc_key).orderBy("place")
    end = F.sum("length").over(doc_window)
    before = F.right(
        F.concat_ws("", F.lag("candidate").over(doc_window), "lead"), context_chars
    )
    candidates = trimmed.distinct().select(
        "doc_id",
        "path",
        (end - F.length("candidate")).alias("start"),
        end.alias("end"),
        before.alias("before"),
        "candidate",
        F.lead("head").over(doc_window).alias("after"),
    )
    return candidates.filter("candidate IS NOT NULL")


def build_finding_features(dictionary: Iterable[str]) -> dict[str, Column]:
    """Build the classifier's feature columns. A null path or context is treated as empty."""
    path, before, value, after = (
        F.coalesce(name, F.lit("")) for name in FINDING_COLUMNS
    )
    path, before, after, value_lower = map(F.lower, (path, before, after, value))
    length = F.greatest(F.length(value), F.lit(1))
    longest_first = sorted(
        {word.lower() for word in dictionary}, key=lambda w: (-len(w), w)
    )
    uncovered = F.regexp_replace(
        value_lower, "|".join(map(re.escape, longest_first)), ""
    )
    last_word = F.regexp_extract(before, r"([\w-]+)\W*$", 1)

    def match_ratio(pattern: str, text: Column = value) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / length

    return {
        "length": length,
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "separators": match_ratio("[/_.-]"),
        "distinct_chars": F.size(F.array_distinct(F.split(value, ""))),
        "is_hexadecimal": value_lower.rlike("^[0-9a-f]+$"),
        "has_key_prefix": value.rlike(_KEY_PREFIX_PATTERN),
        "letter_digit_transitions": match_ratio(
            "[a-z](?=[0-9])|[0-9](?=[a-z])", value_lower
        ),
        "case_transitions": match_ratio("[a-z](?=[A-Z])"),
        "consonant_transitions": match_ratio(
            "[a-z&&[^aeiou]](?=[a-z&&[^aeiou]])", value_lower
        ),
        "repeat_transitions": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": 1 - F.length(uncovered) / length,
        "is_placeholder": value_lower.rlike(_PLACEHOLDER_PATTERN),
        "in_harmless_path": path.rlike(_BENIGN_PATH_PATTERN),
        "in_settings_path": path.rlike(_CONFIG_PATH_PATTERN),
        "is_assigned": before.rlike(f"{_ASSIGNMENT_PATTERN}$"),
        "follows_secret_word": last_word.rlike(_SECRET_WORDS_PATTERN),
        "follows_harmless_word": last_word.rlike(_BENIGN_WORDS_PATTERN),
        "near_secret_word": F.concat_ws(" ", before, after).rlike(
            _SECRET_WORDS_PATTERN
        ),
        "near_placeholder_word": F.concat_ws(" ", before, after).rlike(
            _PLACEHOLDER_PATTERN
        ),
    }


@dataclass(frozen=True)
class SecretFilter:
    """Classifies candidates as secrets or false positives. Without a model, all are flagged."""

    dictionary: tuple[str, ...]
    forest: RandomForestClassificationModel | None

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        dictionary: Iterable[str] = PROGRAMMING_WORDS,
        max_examples: int = 20_000,
        n_trees: int = 40,
        max_depth: int = 10,
    ) -> Self:
        """Train on findings with the ``FINDING_COLUMNS`` and a boolean ``is_secret`` label.

        The forest is fitted on at most ``max_examples`` rows, sampled by hash. Duplicates and rows
        with a null candidate or label are dropped. Unless both classes are present, no model is
        fitted and the filter keeps every candidate.
        """
        dictionary = tuple(dictionary)
        label = F.col("is_secret").cast("double").alias("label")
        labelled = findings.select(*FINDING_COLUMNS, label).dropna(
            subset=["candidate", "label"]
        )
        sampled = (
            labelled.distinct()
            .orderBy(F.xxhash64(*labelled.columns))
            .limit(max_examples)
        )
        examples = materialize(sampled.select("label", _assemble_features(dictionary)))
        if examples.select("label").distinct().count() < 2:
            return cls(dictionary, None)
        forest = RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=0)
        return cls(dictionary, forest.fit(examples))

    def judge(self, findings: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Set each finding's ``score`` and flag it as ``is_secret`` if ``score >= threshold``."""
        unscored = findings.drop("score", "is_secret")
        if self.forest is None:
            scored = unscored.withColumn("score", F.lit(1.0))
        else:
            featurized = unscored.select(
                F.struct("*").alias("finding"), _assemble_features(self.dictionary)
            )
            score = vector_to_array(F.col("probability"))[1].alias("score")
            scored = self.forest.transform(featurized).select("finding.*", score)
        return scored.withColumn("is_secret", F.col("score") >= threshold)

    def scan(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return each candidate's location and classification, omitting text to avoid leaks.

        Texts are scanned in full regardless of length; see ``find_candidates`` for null and
        duplicate handling. Empty input yields no rows, and extra columns are ignored.
        """
        classified = self.judge(find_candidates(docs), threshold)
        return classified.select("doc_id", "path", "start", "end", "score", "is_secret")


def _assemble_features(dictionary: Iterable[str]) -> Column:
    values = (
        feature.cast("double")
        for feature in build_finding_features(dictionary).values()
    )
    return array_to_vector(F.array(*values)).alias("features")
