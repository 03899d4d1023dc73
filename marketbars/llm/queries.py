"""Predefined queries over a directory of corpus tables, each taking ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.anchors import STRICT_KINDS
from marketbars.llm.decontamination import measure_contamination
from marketbars.llm.embedding_duplicates import find_embedding_groups
from marketbars.llm.language import LanguageModel
from marketbars.llm.licenses import find_licenses
from marketbars.llm.main_text import extract_main_text
from marketbars.llm.mixing import MixturePlan, assign_cyclic_weights
from marketbars.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from marketbars.llm.personal_data import detect_pii_spans
from marketbars.llm.phrase_index import PhraseIndex
from marketbars.llm.quality import QualityModel
from marketbars.runtime import repartition_if_small

# Dropping a good document costs more than keeping a borderline one, so the threshold is below 0.5.
MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (1, 2, 3)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split, which is excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    model = LanguageModel.train(docs.filter(~is_held_out()))
    scored = docs.select(
        "doc_id", is_held_out(), model.identify("text").alias("nearest")
    )
    return scored.selectExpr(
        "doc_id", "held_out", "nearest.lang AS lang_pred", "nearest.score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with shingle Jaccard similarity >= 0.85."""
    docs = repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    return near_duplicate_groups(docs, SimilarityConfig(threshold=0.85))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the ``STRICT_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    docs = repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    return docs.select("doc_id", detect_pii_spans("text").alias("found")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRICT_KINDS
        ),
        F.sha2(format_spans(filter_spans(*STRICT_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = extract_main_text(
        repartition_if_small(read_corpus_table(spark, data_dir, "pages"))
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's matches at cosine similarity >= 0.95 and its connected component."""
    return find_embedding_groups(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's declared licenses and flag documents that are only license text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    by_document = find_licenses(docs).groupBy("doc_id")
    license_summary = by_document.agg(
        F.count("*").alias("n_licenses"),
        F.array_join(F.sort_array(F.collect_list("license")), ",").alias("licenses"),
        F.bool_or(F.col("scope") == "text").alias("is_license_text"),
    )
    defaults = {"n_licenses": 0, "licenses": "", "is_license_text": False}
    return (
        docs.select("doc_id").join(license_summary, "doc_id", "left").fillna(defaults)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document shares for a corpus-sized mixture, cycling source weights 1, 2, 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return MixturePlan.plan(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).shares()


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split's labels."""
    docs = repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    score = QualityModel.train(docs, labels).score("text").alias("score")
    scored = docs.select("doc_id", is_held_out(), score)
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    index = PhraseIndex.build(
        repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    )
    overlap = measure_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark"), window_words=10
    )
    items = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


# DuckDB reference implementations of some of the queries, used by the tests to verify results.

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 4, 1) + 1),
        lambda i: array_to_string(w[i:i + 4], ' '))) AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 85 * (x.n + y.n - common.n)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_OVERLAP_SQL = rf"""
WITH
texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark),
words AS (
    SELECT doc_id, item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM texts),
windows AS (
    SELECT DISTINCT item_id, least(len(w), 10) AS width, unnest(list_transform(
        range(1, greatest(len(w) - 9, 1) + 1),
        lambda i: array_to_string(w[i:i + 9], ' '))) AS phrase
    FROM words WHERE doc_id IS NULL AND len(w) > 0),
passages AS (
    SELECT doc_id, unnest(range(1, len(w) - width + 2)) AS start, unnest(list_transform(
        range(1, len(w) - width + 2), lambda i: array_to_string(w[i:i + width - 1], ' '))) AS phrase
    FROM words, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM passages JOIN windows USING (phrase)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""
