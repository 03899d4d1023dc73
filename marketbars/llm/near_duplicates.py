"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Sketch every text. Among documents with identical shingle sets, only the smallest id proceeds.
2. Apply LSH banding to the sketches so that similar documents share buckets.
3. Verify each document that shares a bucket against its hub.
4. Fully verify buckets that still span multiple clusters. Exact filters select the documents that
   could reach the threshold, which avoids enumerating all pairs in a bucket.
5. Merge the verified edges into connected components.

Texts that share no bucket are shuffled at most once, and only if there are too many candidate ids
to broadcast. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.llm import candidates
from marketbars.llm.batches import (
    iter_chunk_slices,
    split_text_batches,
    to_lists,
    sanitize_text,
)
from marketbars.llm.sketching import (
    PARITY_WORDS,
    LSHBanding,
    compute_fingerprints,
    compute_parity_bitmaps,
)
from marketbars.llm.words import shingle_texts
from marketbars.operators.joins import join_lookup, with_group_aggregates, exclude_keys
from marketbars.runtime import materialize

# Near duplicates compress by about 20x, so texts need a much lower broadcast threshold.
_MAX_BROADCAST_TEXT_BYTES = 1 << 20
_ROWS_PER_SALT = 2_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Criteria for matching two documents as near duplicates.

    A document's shingle set holds its distinct n-grams of ``shingle_words`` words, split on
    whitespace and with A-Z lowercased. A shorter text forms a single shingle. Two sets match if
    their Jaccard similarity is at least ``threshold``. LSH banding has a false negative rate of
    about ``miss_rate`` at the threshold, and a much lower one for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words > 0
        ):
            raise ValueError(f"out of range: {self}")

    def is_reached(self, common: Column, total_size: Column) -> Column:
        """Check the threshold in integer arithmetic, given the overlap and the summed set sizes."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return common * ratio.denominator >= (total_size - common) * ratio.numerator


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id``, with ``n_shingles``, ``component_id`` and ``kept``.

    Each connected component is identified by its smallest id, and that document is kept. Texts are
    compared without truncation, and those that are null or have no words match nothing. Rows with
    the same id are treated as one document, using the text with the most shingles. Rows with a null
    id are omitted, and empty input produces empty output. Other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").alias("id"), sanitize_text("text").alias("text")
    )
    texts = texts.filter("id IS NOT NULL").withColumn("text_hash", F.xxhash64("text"))
    sketches = _with_canonical_ids(_compute_sketches(texts, similarity))
    members = candidates.find_shared_buckets(
        sketches.filter("id = original AND size > 0")
    )

    candidate_keys = sketches.select("id", "text_hash").join(
        members.select("id").distinct(), "id", "semi"
    )
    texts = materialize(
        join_lookup(texts, candidate_keys, ["id", "text_hash"], "semi").drop(
            "text_hash"
        )
    )
    hub_edges = _verify(candidates.pair_with_hubs(members), texts, similarity)

    members = materialize(
        candidates.with_cluster(members.drop("centrality"), hub_edges)
    )
    unresolved = (
        candidates.find_multi_cluster_groups(members, "bucket")
        .select("id", "family")
        .distinct()
    )
    prefixes = _build_prefix_index(
        _compute_shingles(texts.join(unresolved, "id"), similarity), similarity
    )
    cross_cluster_edges = _verify(
        _generate_candidate_pairs(prefixes, similarity), texts, similarity
    )

    vertices = sketches.select("id", "size", "original")
    components = candidates.with_components(
        vertices, hub_edges.unionByName(cross_cluster_edges)
    )
    return components.selectExpr(
        "id AS doc_id", "size AS n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``near_duplicate_groups`` keeps, with all their columns.

    If a kept id has multiple rows, the one with the longest text is used. Null-id rows are kept.
    """
    doc_id = F.col("doc_id")
    near_duplicate_ids = (
        near_duplicate_groups(docs, similarity).filter("NOT kept").select("doc_id")
    )
    id_counts = docs.filter(doc_id.isNotNull()).groupBy("doc_id").count()
    repeated_ids = materialize(id_counts.filter("count > 1").select("doc_id"))
    retained_docs = exclude_keys(docs, doc_id, near_duplicate_ids)
    if repeated_ids.isEmpty():
        return retained_docs
    longest_row = F.max_by(F.struct("*"), F.struct(F.length("text"), "text")).alias(
        "row"
    )
    deduplicated = (
        retained_docs.join(repeated_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(longest_row)
        .select("row.*")
    )
    return exclude_keys(retained_docs, doc_id, repeated_ids).unionByName(deduplicated)


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each id's shingle set ``size``, two-part fingerprint and LSH ``buckets``."""
    banding = LSHBanding.for_threshold(similarity.threshold, similarity.miss_rate)

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingle_sets = shingle_texts(batch["text"], similarity.shingle_words)
            high, low = compute_fingerprints(shingle_sets)
            base_columns = {
                "id": batch["id"],
                "text_hash": batch["text_hash"],
                "size": shingle_sets.sizes,
            }
            buckets = to_lists(banding.buckets(shingle_sets))
            yield pa.record_batch(
                {**base_columns, "high": high, "low": low, "buckets": buckets}
            )

    sketch_ddl = "size BIGINT, high BIGINT, low BIGINT, buckets ARRAY<BIGINT>"
    schema = f"{texts.drop('text').schema.toDDL()}, {sketch_ddl}"
    sketches = materialize(texts.mapInArrow(sketch_partition, schema))
    # Counting ids is far cheaper than shuffling sketches, which is only needed for duplicate ids.
    if sketches.groupBy("id").count().filter("count > 1").isEmpty():
        return sketches
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("size"), "text_hash")
    )
    return materialize(
        sketches.withColumn("place", row_number).filter("place = 1").drop("place")
    )


def _with_canonical_ids(sketches: DataFrame) -> DataFrame:
    """Add ``original``, the smallest id with the same shingle set. Empty sets keep their own id."""
    by_fingerprint = sketches.filter("size > 0").groupBy("high", "low")
    canonical_ids = by_fingerprint.agg(
        F.min("id").alias("original"), F.count("*").alias("n")
    ).filter("n > 1")
    joined = join_lookup(sketches, canonical_ids.drop("n"), ["high", "low"], "left")
    return joined.withColumn("original", F.coalesce("original", "id"))


def _verify(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs (``id``, ``other``) whose exact Jaccard similarity meets the threshold."""

    def compute_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], batch["other_text"]):
                left = shingle_texts(batch["text"][chunk], similarity.shingle_words)
                right = shingle_texts(
                    batch["other_text"][chunk], similarity.shingle_words
                )
                sides = (
                    np.split(sets.values, sets.bounds[1:-1]) for sets in (left, right)
                )
                overlaps = [
                    len(np.intersect1d(*pair, assume_unique=True))
                    for pair in zip(*sides)
                ]
                ids = {"id": batch["id"][chunk], "other": batch["other"][chunk]}
                yield pa.record_batch(
                    {**ids, "common": overlaps, "total": left.sizes + right.sizes}
                )

    pairs = materialize(pairs.select("id", "other"))
    swapped = pairs.toDF("other", "id")
    with_other_text = join_lookup(
        swapped, texts, ["id"], max_broadcast_bytes=_MAX_BROADCAST_TEXT_BYTES
    )
    with_other_text = with_other_text.selectExpr(
        "other AS id", "id AS other", "text AS other_text"
    )
    text_pairs = join_lookup(
        with_other_text, texts, ["id"], max_broadcast_bytes=_MAX_BROADCAST_TEXT_BYTES
    )
    pair_overlaps = text_pairs.mapInArrow(
        compute_overlaps, f"{pairs.schema.toDDL()}, common BIGINT, total BIGINT"
    )
    matches = pair_overlaps.filter(
        similarity.is_reached(F.col("common"), F.col("total"))
    )
    return materialize(matches.select("id", "other"))


def _compute_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace each text with its shingle set's ``size``, ``parity`` bitmap and ``shingles``."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = shingle_texts(batch["text"], similarity.shingle_words)
            base_columns = {
                "id": batch["id"],
                "family": batch["family"],
                "size": sets.sizes,
            }
            shingles = pa.ListArray.from_arrays(sets.bounds, sets.values.view(np.int64))
            yield pa.record_batch(
                {
                    **base_columns,
                    "parity": to_lists(compute_parity_bitmaps(sets)),
                    "shingles": shingles,
                }
            )

    base_ddl = texts.select("id", "family").schema.toDDL()
    shingle_ddl = "size BIGINT, parity ARRAY<BIGINT>, shingles ARRAY<BIGINT>"
    return materialize(
        texts.mapInArrow(shingle_partition, f"{base_ddl}, {shingle_ddl}")
    )


def _build_prefix_index(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Index each set's rarest shingles, at least one of which any cross-cluster match must share.

    Under a global shingle ordering, ``reach`` is an upper bound on the overlap of two sets: the
    number of shingles from their first shared one onward. Shingles that occur in only one cluster
    cannot contribute to the overlap. Shingles that occur in exactly the same documents are merged
    into one ``token``. See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
    (2008).
    """
    occurrences = shingle_sets.select(
        "id", "family", F.explode("shingles").alias("shingle")
    )
    tokens = with_group_aggregates(
        occurrences,
        ["shingle"],
        having="is_shared",
        frequency=F.count("*"),
        token=F.bit_xor(F.xxhash64("id")),
        is_shared=F.min("family") != F.max("family"),
    )
    token_counts = tokens.groupBy("id", "frequency", "token").count()
    frequency_window = Window.partitionBy("id").orderBy(F.desc("frequency"), "token")
    overlap_bounds = token_counts.select(
        "id", "token", F.sum("count").over(frequency_window).alias("reach")
    )
    max_overlap, size = F.col("reach"), F.col("size")
    entries = overlap_bounds.join(shingle_sets.drop("shingles"), "id")
    return materialize(
        entries.filter(similarity.is_reached(max_overlap, size + max_overlap))
    )


def _generate_candidate_pairs(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the cross-cluster pairs that pass the prefix and bitmap filters.

    A token's ``in_crowd`` rows are never paired with each other, and hot tokens are salted.
    """
    entries = candidates.find_multi_cluster_groups(
        prefixes, "token", minus_least_size=-F.col("size")
    )
    min_total_size = F.col("size") - F.col("minus_least_size")
    entries = entries.filter(similarity.is_reached(F.col("reach"), min_total_size))
    n_salts = F.ceil((F.col("n_crowd") + F.col("n_rest")) / _ROWS_PER_SALT)
    replicated = entries.filter("NOT in_crowd").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    salted = entries.withColumn("salt", F.pmod(F.xxhash64("id"), n_salts))

    total_size = F.col("a.size") + F.col("b.size")
    hamming_distances = (
        F.expr(f"bit_count(a.parity[{i}] ^ b.parity[{i}])") for i in range(PARITY_WORDS)
    )
    max_overlap = F.least(
        "a.reach", "b.reach", F.shiftright(total_size - sum(hamming_distances), 1)
    )
    return (
        replicated.alias("a")
        .join(salted.alias("b"), ["token", "salt"])
        .filter("a.family != b.family AND (b.in_crowd OR a.id > b.id)")
        .filter(similarity.is_reached(max_overlap, total_size))
        .selectExpr("greatest(a.id, b.id) AS id", "least(a.id, b.id) AS other")
        .distinct()
    )
