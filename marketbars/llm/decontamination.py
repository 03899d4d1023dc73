"""Detect and remove benchmark contamination in training documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.llm.phrase_index import PhraseIndex, tokenize
from marketbars.operators.joins import exclude_keys

_DOCUMENT_KEY = ["segment", "place"]


def build_benchmark_ngrams(benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Return each item's word n-grams as phrases. A shorter, non-empty item yields one phrase."""
    items = benchmark.select(
        F.col("item_id").alias("phrase_id"), tokenize("text").alias("terms")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("terms") - window_words + 1, F.lit(1))
    )
    ngrams = F.transform(starts, lambda start: F.slice("terms", start, window_words))
    return items.select("phrase_id", F.explode(ngrams).alias("terms"))


def measure_contamination(
    index: PhraseIndex, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Measure each indexed row's n-gram overlap with the benchmark items (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, the word ``spans`` covered by n-gram matches, their total
    length ``n_hit``, and the sorted ids of the matched ``items``. A match may contain up to
    ``slop`` intervening words. Null text is treated as empty in both inputs. Items with a null id
    count toward matches but are not listed; duplicate ids are listed once. Texts are never
    truncated and other columns are ignored. An empty benchmark yields no matches, and an empty
    index yields no rows.
    """
    matches = index.search(build_benchmark_ngrams(benchmark, window_words), slop)
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = F.coalesce(F.col("start") > prev_max_end, F.lit(True)).cast("int")
    with_span_ids = matches.withColumn("opens", is_new_span).withColumn(
        "n", F.sum("opens").over(doc_window)
    )
    spans = with_span_ids.groupBy(*_DOCUMENT_KEY, "n").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.collect_set("phrase_id").alias("items"),
    )
    doc_hits = spans.groupBy(*_DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias(
            "items"
        ),
    )
    documents = index.documents().join(doc_hits, _DOCUMENT_KEY, "left")
    return documents.select(
        "doc_id",
        "n_words",
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array()).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram, preserving all columns.

    Each row is evaluated on its own text, even if its id is duplicated or null.
    """
    row_key = F.struct(
        F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("text")
    )
    index = PhraseIndex.build(docs.select(row_key.alias("doc_id"), "text"))
    matches = index.search(build_benchmark_ngrams(benchmark, window_words), slop)
    return exclude_keys(docs, row_key, matches.select("doc_id").distinct())
