"""Test near-duplicate embedding detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from marketbars.llm import embedding_duplicates
from marketbars.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from marketbars.llm.embedding_duplicates import find_embedding_groups
from tests.compare import assert_same_rows
from tests.llm.corpus import connected_components, with_conflicting_columns
from tests.made_up import frame

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """Generate random unit vectors with exactly the given cosine similarity to ``vectors``."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = unit(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.array(
        [[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)]
    )
    np.testing.assert_allclose(hadamard_transform(np.eye(16)), matrix / 4)


@pytest.mark.parametrize(
    ("n_vectors", "length", "cosine"),
    [
        (500, 10, 0.95),
        (10**5, 64, 0.95),
        (10**9, 64, 0.95),
        (10**4, 200, 0.95),
        (500, 64, 0.8),
    ],
)
def test_recall_at_threshold_holds_across_dataset_sizes(n_vectors, length, cosine):
    rng = np.random.default_rng(1)
    lsh = CrossPolytopeLSH.tuned(n_vectors, length, cosine, 1e-5)
    vectors = unit(rng.standard_normal((1000, length)))
    buckets, neighbour_buckets = map(
        lsh.buckets, (vectors, vectors_at_cosine(rng, vectors, cosine))
    )
    assert (buckets[:, :, None] == neighbour_buckets[:, None, :]).any(
        axis=(1, 2)
    ).mean() >= 0.999
    _, sizes = np.unique(buckets, return_counts=True)
    collision_probability = (
        (sizes * (sizes - 1)).sum() / (len(buckets) * (len(buckets) - 1)) / lsh.tables
    )
    assert collision_probability * n_vectors < 2


def test_counts_each_link_once_across_tables_and_tiles(spark):
    rng = np.random.default_rng(1)
    base_vectors = unit(rng.standard_normal((300, 64)))
    tight_cluster = vectors_at_cosine(rng, base_vectors[[0] * 120], 0.998)
    loose_clusters = vectors_at_cosine(rng, base_vectors[[0] * 60 + [1] * 120], 0.975)
    chain = [base_vectors[2:12]]
    for _ in range(6):
        chain.append(vectors_at_cosine(rng, chain[-1], 0.96))
    near_misses = vectors_at_cosine(rng, base_vectors[20:60], 0.9499)
    vectors = np.vstack(
        [
            base_vectors,
            tight_cluster,
            loose_clusters,
            *chain[1:],
            near_misses,
            loose_clusters[:30],
            loose_clusters[:10],
        ]
    )
    vectors = rng.permutation(vectors) * rng.choice([0.5, 1, 4], (len(vectors), 1))

    adjacency = unit(vectors) @ unit(vectors).T >= 0.95
    component_ids = connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, root, n == root)
        for n, root in component_ids.items()
    ]
    actual = find_embedding_groups(
        frame(spark, enumerate(vectors), SCHEMA), block_rows=40
    )
    assert_same_rows(actual, expected)


def test_counts_dense_cluster_without_pairwise_comparison(spark, monkeypatch):
    original_compare_tiles = embedding_duplicates._compare_tiles
    tile_counts = []

    def compare_tiles_spy(tiles, *args):
        tile_counts.append(tiles.count())
        return original_compare_tiles(tiles, *args)

    monkeypatch.setattr(embedding_duplicates, "_compare_tiles", compare_tiles_spy)
    rng = np.random.default_rng(2)
    cluster = vectors_at_cosine(
        rng, unit(rng.standard_normal((1, 64)))[[0] * 3000], 0.999
    )
    actual = find_embedding_groups(
        frame(spark, enumerate([*cluster, *cluster[[7] * 2000]]), SCHEMA)
    )
    assert actual.groupBy("n_links", "component_id").count().collect() == [
        (4999, 0, 5000)
    ]
    assert tile_counts == [0]


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_embeddings),
        (None, [3.0, 4.0]),
        (20, [3.0, 4.0, 0.0]),
        (21, [-3.0, -4.0]),
    ]
    rows += [
        (22, [3e300, 4e300]),
        (23, [3e-300, 4e-300]),
        *[(24, [3.0, 4.0])] * 2,
        (24, None),
    ]
    rows += [(25, [1.0] * 5000), (26, [1.0] * 4999 + [2.0])]
    expected = [(n, 0, n, True) for n in (*range(12), 20, 21)]
    expected += [(n, 2, 22, n == 22) for n in (22, 23, 24)]
    expected += [(25, 1, 25, True), (26, 1, 25, False)]
    assert_same_rows(
        find_embedding_groups(with_conflicting_columns(frame(spark, rows, SCHEMA))),
        expected,
    )


def test_handles_empty_input(spark):
    assert find_embedding_groups(frame(spark, [], SCHEMA)).collect() == []
