"""Group near-duplicate embeddings by cosine similarity.

1. Identical vectors are deduplicated, keeping a count of the copies.
2. Cross-polytope LSH assigns similar vectors to shared buckets.
3. Vectors within half the threshold angle of their hub form a cluster (``family``). By the triangle
   inequality every pair in a cluster is linked, so those links are counted without comparison.
4. The remaining pairs in a bucket are verified by matrix multiplication, in tiles of bounded size.
   Each tile emits link counts and a spanning forest rather than individual pairs.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm import candidates
from marketbars.llm.batches import to_lists, to_matrix
from marketbars.llm.cross_polytope import CrossPolytopeLSH
from marketbars.operators.joins import join_lookup
from marketbars.runtime import materialize

_TILE_KEY = ("bucket", "first_block", "second_block")
_ROW_BATCH_SIZE = 2_000
_PAIR_BATCH_SIZE = 20_000
# Well above the cosine's floating-point error, so a cluster never contains an unlinked pair.
_COSINE_TOLERANCE = 1e-9


def find_embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-5,
    block_rows: int = 1_000,
) -> DataFrame:
    """Return one row per ``vec_id`` with ``n_links``, ``component_id`` and ``kept``.

    Vectors that share a bucket are linked if their double-precision cosine similarity is at least
    ``threshold``. At any dataset size, a pair exactly at the threshold is missed with a probability
    of about ``miss_rate``. ``n_links`` counts a vector's direct links. ``component_id`` is the
    smallest id in the connected component, and that vector is marked as ``kept``.

    An ``embedding`` that is null, empty or zero, or has a null or non-finite element, is invalid and
    has no links. Vectors of different lengths are never linked. Duplicate ids resolve to their
    greatest valid vector. Rows with a null id are dropped, and empty input returns no rows.
    """
    items = _with_canonical_ids(embeddings)
    distinct_vectors = items.filter("id = original AND vector IS NOT NULL")
    n_vectors, max_dimensions = distinct_vectors.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    hashing = CrossPolytopeLSH.tuned(
        n_vectors, max_dimensions or 1, threshold, miss_rate
    )
    vectors = _with_lsh_buckets(distinct_vectors, hashing)
    members = candidates.find_shared_buckets(vectors)
    half_angle_cosine = ((1 + threshold) / 2) ** 0.5 + _COSINE_TOLERANCE
    hub_links = _filter_similar_pairs(
        candidates.pair_with_hubs(members), vectors, half_angle_cosine
    )

    members = materialize(
        candidates.with_cluster(members.drop("centrality"), hub_links)
    )
    tiles = _assign_tiles(
        candidates.find_multi_cluster_groups(members, "bucket"), block_rows
    ).join(vectors, "id")
    tile_links = _compare_tiles(tiles, threshold, hashing)

    clusters = materialize(
        candidates.with_cluster(vectors.select("id", "copies"), hub_links)
    )
    cluster_sizes = clusters.groupBy("family").agg(F.sum("copies").alias("n_family"))
    cross_cluster_counts = tile_links.groupBy("id").agg(
        F.sum("n_links").alias("n_across")
    )
    counts = join_lookup(clusters, cluster_sizes, ["family"]).join(
        cross_cluster_counts, "id", "left"
    )
    counts = counts.selectExpr(
        "id AS original", "n_family - 1 + ifnull(n_across, 0) AS n_links"
    )
    items_with_counts = join_lookup(
        items.select("id", "original"), counts, ["original"], "left"
    )

    links = hub_links.unionByName(
        tile_links.filter("id != other").select("id", "other")
    )
    grouped = candidates.with_components(
        items_with_counts.fillna({"n_links": 0}), links
    )
    return grouped.selectExpr("id AS vec_id", "n_links", "component_id", "kept")


def _with_canonical_ids(embeddings: DataFrame) -> DataFrame:
    """Return each ``id`` with its valid ``vector``, the smallest id sharing it, and the copy count."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_vector = F.when(
        is_finite & F.exists(vector, lambda value: value != 0), vector
    )
    by_id = embeddings.filter("vec_id IS NOT NULL").groupBy(F.col("vec_id").alias("id"))
    vectors = materialize(by_id.agg(F.max(valid_vector).alias("vector")))

    vectors = vectors.withColumns(
        {"high": F.xxhash64("vector"), "low": F.xxhash64(F.lit(1), "vector")}
    )
    by_hash = vectors.filter("vector IS NOT NULL").groupBy("high", "low")
    duplicate_groups = by_hash.agg(
        F.min("id").alias("first"), F.count("*").alias("n")
    ).filter("n > 1")
    joined = join_lookup(vectors, duplicate_groups, ["high", "low"], "left")
    canonical_exprs = ("ifnull(first, id) AS original", "ifnull(n, 1) AS copies")
    return materialize(joined.selectExpr("id", "vector", *canonical_exprs))


def _with_lsh_buckets(
    distinct_vectors: DataFrame, hashing: CrossPolytopeLSH
) -> DataFrame:
    """Normalize each ``vector`` to unit length and add its LSH ``buckets``."""

    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"])
            for length in lengths.unique():
                same_length_rows = batch.filter(pc.equal(lengths, length))
                for start in range(0, len(same_length_rows), _ROW_BATCH_SIZE):
                    rows = same_length_rows.slice(start, _ROW_BATCH_SIZE)
                    unit_vectors = _normalize_rows(to_matrix(rows["vector"]))
                    columns = {
                        "id": rows["id"],
                        "copies": rows["copies"],
                        "vector": to_lists(unit_vectors),
                    }
                    yield pa.record_batch(
                        {**columns, "buckets": to_lists(hashing.buckets(unit_vectors))}
                    )

    vectors = distinct_vectors.select("id", "copies", "vector")
    schema = f"{vectors.schema.toDDL()}, buckets ARRAY<BIGINT>"
    return materialize(vectors.mapInArrow(add_buckets, schema))


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    # Divide by the largest absolute value first so the squares do not overflow or underflow.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _filter_similar_pairs(
    pairs: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    pairs = materialize(pairs)
    hubs = vectors.selectExpr("id AS other", "vector AS other_vector")
    hubs = hubs.join(pairs.select("other").distinct(), "other", "semi")
    vector_pairs = join_lookup(
        pairs.join(vectors.select("id", "vector"), "id"), hubs, ["other"]
    )
    similar_pairs = vector_pairs.filter(_dot("vector", "other_vector") >= min_cosine)
    return materialize(similar_pairs.select("id", "other"))


def _dot(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def _assign_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Split each bucket into blocks and replicate each row to every block pair containing its block.

    Blocks of the dominant cluster (``in_crowd``) come last and are not paired with each other. A
    small bucket is a single block.
    """
    is_large = F.col("n_crowd") + F.col("n_rest") > block_rows
    n_rest_blocks = F.ceil(F.col("n_rest") / block_rows)
    n_dominant_blocks = F.when(
        is_large, F.ceil(F.col("n_crowd") / block_rows)
    ).otherwise(0)
    in_dominant_block = is_large & F.col("in_crowd")
    id_hash = F.xxhash64("id")
    dominant_block = n_rest_blocks + F.pmod(id_hash, n_dominant_blocks)
    block = F.when(in_dominant_block, dominant_block).otherwise(
        F.pmod(id_hash, n_rest_blocks)
    )
    n_partners = F.when(in_dominant_block, n_rest_blocks).otherwise(
        n_rest_blocks + n_dominant_blocks
    )
    partner = F.explode(F.sequence(F.lit(0), n_partners - 1)).alias("partner")
    paired = members.select("id", "family", "bucket", block.alias("block"), partner)
    block_pair_exprs = (
        "least(block, partner) AS first_block",
        "greatest(block, partner) AS second_block",
    )
    return paired.selectExpr("id", "family", "bucket", "block", *block_pair_exprs)


def _compare_tiles(
    tiles: DataFrame, threshold: float, hashing: CrossPolytopeLSH
) -> DataFrame:
    """Return ``n_links`` and the component root (``other``) for each linked ``id`` within each tile."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in _iter_tiles(batches):
            left, right = _find_tile_edges(tile, threshold, hashing)
            if len(left):
                src = np.concatenate((left, right))
                dst = np.concatenate((right, left))
                n_links = np.zeros(len(tile), np.int64)
                np.add.at(n_links, src, tile["copies"].to_numpy()[dst])
                root_ids = tile["id"].take(_find_component_roots(len(tile), src, dst))
                result = pa.record_batch(
                    {"id": tile["id"], "other": root_ids, "n_links": n_links}
                )
                yield result.filter(n_links > 0)

    id_type = tiles.schema["id"].dataType.simpleString()
    ordered = tiles.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY, "block")
    return materialize(
        ordered.mapInArrow(
            compare_partition, f"id {id_type}, other {id_type}, n_links BIGINT"
        )
    )


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield tiles from sorted batches. Most have two rows, too few to justify a grouped UDF call."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        keys = np.column_stack([rows[name].to_numpy() for name in _TILE_KEY])
        starts = [0, *np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1]
        yield from (rows[start:end] for start, end in pairwise(starts))
        pending = [rows[starts[-1] :]]
    yield from pending


def _find_tile_edges(
    tile: pa.RecordBatch, threshold: float, hashing: CrossPolytopeLSH
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of cross-cluster links. A pair counts only in its lowest shared bucket id."""
    vectors = to_matrix(tile["vector"])
    blocks = tile["block"].to_numpy()
    clusters = tile["family"].to_numpy(zero_copy_only=False)
    first_end = blocks.searchsorted(tile["first_block"][0].as_py(), "right")
    second_start = blocks.searchsorted(tile["second_block"][0].as_py())
    left, right = np.nonzero(
        vectors[:first_end] @ vectors[second_start:].T >= threshold
    )
    right = right + second_start
    edge_mask = (left < right) & (clusters[left] != clusters[right])

    buckets = to_matrix(tile["buckets"]).reshape(len(tile), hashing.tables, -1)
    edge_indices = np.flatnonzero(edge_mask)
    for start in range(0, len(edge_indices), _PAIR_BATCH_SIZE):
        pairs = edge_indices[start : start + _PAIR_BATCH_SIZE]
        left_buckets = buckets[left[pairs]]
        right_buckets = buckets[right[pairs]]
        is_shared = (left_buckets[:, :, :, None] == right_buckets[:, :, None, :]).any(
            axis=3
        )
        edge_mask[pairs] = ~(
            is_shared & (left_buckets < tile["bucket"][0].as_py())
        ).any(axis=(1, 2))
    return left[edge_mask], right[edge_mask]


def _find_component_roots(n_rows: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each row's component. Edges must be given in both directions."""
    roots = np.arange(n_rows)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        roots = roots[roots]
    return roots
