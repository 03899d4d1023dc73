"""A positional inverted index for phrase search, stored as Parquet.

The corpus is split into segments of whole documents, each with its own posting list for every term.
As a result, posting lists do not grow with the corpus, frequent terms do not become hot keys, and
building the index needs no shuffle. A search shuffles only the encoded postings of its query terms.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.batches import split_text_batches, sanitize_text
from marketbars.llm.postings import NO_TERM, Postings, encode_positions
from marketbars.llm.words import NOT_ALPHANUMERIC, Words, sizes_to_offsets, expand_runs
from marketbars.operators.joins import join_lookup
from marketbars.operators.numbering import number_rows
from marketbars.runtime import new_folder, union_all


def tokenize(text: Column | str) -> Column:
    """Split text into index terms: runs of digits, letters and non-ASCII, with A-Z lowercased."""
    lowercased = F.translate(
        sanitize_text(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(
        lowercased, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )


@dataclass(frozen=True)
class PhraseIndex:
    """A positional inverted index backed by a DataFrame.

    Each ``segment`` has one row per ``term`` with its encoded ``positions``, plus a metadata row
    with a null term that lists the ``doc_ids`` and word ``counts`` of its documents in order.
    """

    rows: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, segment_bytes: int = 4 << 20
    ) -> Self:
        """Index every word of every row, writing to a new folder at ``path`` or in the shared folder.

        Each row is a separate document, even if its ``doc_id`` is null or duplicated. A null text
        has no words.
        """

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_segment_id = TaskContext.get().partitionId() << 32
            for segment_id, batch in enumerate(
                split_text_batches(batches, segment_bytes), first_segment_id
            ):
                yield from _build_segment(segment_id, batch).to_batches()

        doc_id_type = docs.schema["doc_id"].dataType.simpleString()
        metadata_ddl = f"doc_ids ARRAY<{doc_id_type}>, counts ARRAY<BIGINT>"
        schema = f"segment BIGINT, term BINARY, positions BINARY, {metadata_ddl}"
        texts = docs.select("doc_id", sanitize_text("text").alias("text"))
        path = path or new_folder(docs.sparkSession, "index")
        texts.mapInArrow(index_partition, schema).write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load an existing index from ``path``."""
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return each document's ``segment``, ordinal in it (``place``), ``doc_id`` and ``n_words``."""
        metadata = self.rows.filter("term IS NULL")
        exploded_docs = F.posexplode(F.arrays_zip("doc_ids", "counts")).alias(
            "place", "doc"
        )
        doc_columns = ("doc.doc_ids AS doc_id", "doc.counts AS n_words")
        return metadata.select("segment", exploded_docs).selectExpr(
            "segment", "place", *doc_columns
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, block_phrases: int = 200_000
    ) -> DataFrame:
        """Find all matches of ``phrases``, given as rows of ``phrase_id`` and ``terms``.

        A match contains the terms in order within one document, with at most ``slop`` intervening
        words in total. Each result has the document's ``segment``, ``place`` and ``doc_id``, the
        ``phrase_id``, the word offsets ``start`` and ``end`` (exclusive) and ``is_exact``. Only a
        phrase's shortest match is returned for each start offset. Phrases may share an id.
        Duplicate phrases count once, and empty phrases match nothing. Phrases are broadcast in
        batches of ``block_phrases``.
        """
        valid_phrases = phrases.select(
            "phrase_id", F.array_compact("terms").alias("terms")
        )
        valid_phrases = valid_phrases.filter(F.size("terms") > 0).distinct()
        numbered = number_rows(valid_phrases, ["terms", "phrase_id"], "number", start=0)
        offsets = range(0, max(numbered.count(), 1), block_phrases)
        blocks = (
            numbered.filter(F.col("number").between(n, n + block_phrases - 1))
            for n in offsets
        )
        return union_all(self._search_block(block, slop) for block in blocks)

    def _search_block(self, phrases: DataFrame, slop: int) -> DataFrame:
        phrases = phrases.select("phrase_id", F.col("terms").cast("array<binary>"))
        broadcast_phrases = phrases.sparkSession.sparkContext.broadcast(
            _PhraseBatch.of(phrases.toArrow()).fields
        )

        def search_segment(rows: pa.Table) -> pa.Table:
            return _PhraseBatch(*broadcast_phrases.value).occurrences(rows, slop)

        query_terms = phrases.select(F.explode("terms").alias("term")).distinct()
        postings = join_lookup(
            self.rows.drop("doc_ids", "counts"), query_terms, ["term"], "semi"
        )
        segments = union_all(
            [postings, self.rows.filter("term IS NULL").drop("positions")]
        )
        doc_id_type = self.rows.schema["doc_ids"].dataType.elementType.simpleString()
        phrase_id_type = phrases.schema["phrase_id"].dataType.simpleString()
        return segments.groupBy("segment").applyInArrow(
            search_segment,
            f"segment BIGINT, place INT, doc_id {doc_id_type}, phrase_id {phrase_id_type}, "
            "start BIGINT, end BIGINT, is_exact BOOLEAN",
        )


def _build_segment(segment_id: int, docs: pa.RecordBatch) -> pa.Table:
    words = Words.of(docs["text"], NOT_ALPHANUMERIC)
    terms = words.as_binary().dictionary_encode()
    postings = {
        "segment": np.full(len(terms.dictionary), segment_id),
        "term": terms.dictionary.cast(pa.binary()),
        "positions": encode_positions(terms.indices.to_numpy()),
    }
    metadata = {
        "segment": [segment_id],
        "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
        "counts": [np.diff(words.bounds)],
    }
    return pa.concat_tables(
        [pa.table(postings), pa.table(metadata)], promote_options="default"
    )


@dataclass(frozen=True)
class _PhraseBatch:
    """A batch of phrases, encoded as a padded matrix of indices into ``vocabulary``."""

    ids: pa.ChunkedArray
    vocabulary: pa.Array
    matrix: np.ndarray

    @classmethod
    def of(cls, phrases: pa.Table) -> Self:
        lengths = pc.list_value_length(phrases["terms"]).to_numpy()
        terms = pc.list_flatten(phrases["terms"]).combine_chunks().dictionary_encode()
        matrix = np.full((len(lengths), lengths.max(initial=1)), NO_TERM, np.int32)
        matrix[expand_runs(lengths)] = terms.indices.to_numpy()
        return cls(phrases["phrase_id"], terms.dictionary, matrix)

    @property
    def fields(self) -> tuple:
        """The fields as a plain tuple, which can be broadcast to executors without this library."""
        return self.ids, self.vocabulary, self.matrix

    def occurrences(self, segment: pa.Table, slop: int) -> pa.Table:
        """Find all phrase matches in one segment."""
        metadata = segment.filter(segment["term"].is_null())
        postings = segment.filter(segment["term"].is_valid())
        term_ids = pc.index_in(postings["term"], self.vocabulary).to_numpy()
        matches = [np.empty((3, 0), np.int64)]
        if len(term_ids):
            matches += Postings.unpack(
                term_ids, postings["positions"].to_pylist()
            ).find(self.matrix, slop)
        phrase_idx, start, end = np.concatenate(matches, axis=1)

        doc_offsets = sizes_to_offsets(metadata["counts"][0].values.to_numpy())
        doc_idx = doc_offsets.searchsorted(start, "right") - 1
        occurrences = {
            "segment": np.full(len(doc_idx), metadata["segment"][0].as_py()),
            "place": doc_idx.astype(np.int32),
            "doc_id": metadata["doc_ids"][0].values.take(doc_idx),
            "phrase_id": self.ids.take(phrase_idx),
            "start": start - doc_offsets[doc_idx],
            "end": end - doc_offsets[doc_idx],
            "is_exact": end - start == (self.matrix[phrase_idx] != NO_TERM).sum(axis=1),
        }
        return pa.table(occurrences).filter(end <= doc_offsets[doc_idx + 1])
