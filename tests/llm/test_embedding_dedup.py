"""Test embedding near-duplicate detection against brute-force pairwise comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm.cliques import FRINGE, assign_clique, find_dense_bucket_centres
from tallyloom.llm.embedding_dedup import embedding_components
from tallyloom.llm.queries import embedding_near_duplicates
from tallyloom.llm.sign_hashing import SignHashing
from tests.llm.corpus import with_conflicting_columns
from tests.llm.graphs import reference_connected_components
from tests.support.running import values


def vector_at_cosine(vector, cosine, rng):
    """Return a random unit vector with the given cosine similarity to the unit vector `vector`."""
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ vector * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def random_unit_vectors(count, rng):
    vectors = rng.standard_normal((count, 32))
    return list(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))


def assert_matches_brute_force(spark, vectors, block_size):
    matrix = np.array(vectors, np.float32).astype(float)
    labels = np.array([n % 11 == 10 for n in range(len(matrix))], int)
    rows = zip(range(len(matrix)), matrix.tolist(), labels.tolist())
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, label int"
    )

    result_df = embedding_components(
        embeddings_df, within="label", recall=0.99999, block_size=block_size
    )

    norms = np.linalg.norm(matrix, axis=1)
    adjacency = (matrix @ matrix.T / np.outer(norms, norms) >= 0.93) & (
        labels == labels[:, None]
    )
    roots = reference_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    assert values(result_df) == [
        (n, adjacency[n].sum() - 1, roots[n], roots[n] == n) for n in roots
    ]


@pytest.mark.parametrize("block_size", [16, 1024])
def test_edge_counts_and_components_match_brute_force(spark, block_size):
    rng = np.random.default_rng(3)
    vectors = random_unit_vectors(100, rng)
    vectors += [vector_at_cosine(vectors[0], 0.97, rng) for _ in range(100)]
    vectors += [vectors[1]] * 30 + [vectors[1] * 5]
    vectors += [
        vector_at_cosine(vectors[n], 0.9301 if n % 2 else 0.9299, rng)
        for n in range(1, 40)
    ]
    for _ in range(20):
        vectors.append(vector_at_cosine(vectors[-1], 0.95, rng))
    assert_matches_brute_force(spark, vectors, block_size)


def test_fringe_and_cross_cluster_edges_match_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = random_unit_vectors(200, rng)
    isolated_centre, base_centre = vectors[:2]
    for centre in (
        isolated_centre,
        base_centre,
        vector_at_cosine(base_centre, 0.92, rng),
    ):
        vectors += [
            vector_at_cosine(centre, rng.uniform(0.985, 1), rng) for _ in range(300)
        ]
    vectors += vectors[-20:] * 2
    vectors += [
        vector_at_cosine(base_centre, rng.uniform(0.82, 0.99), rng) for _ in range(150)
    ]
    assert_matches_brute_force(spark, vectors, block_size=32)


def test_finds_one_centre_per_dense_cluster_and_assigns_vectors_by_angle(spark):
    rng = np.random.default_rng(7)
    (true_centre,) = random_unit_vectors(1, rng)
    cluster_rows = [
        (n % 2, (vector_at_cosine(true_centre, 0.99, rng) * 10.0**n).tolist())
        for n in range(-200, 200)
    ]
    buckets_df = spark.createDataFrame(
        [*cluster_rows, (0, [1.0, 2.0])], "key long, vector array<double>"
    )
    assert find_dense_bucket_centres(buckets_df, crowd=200, threshold=0.93) == []
    (centre,) = find_dense_bucket_centres(buckets_df, crowd=100, threshold=0.93)
    assert centre @ true_centre > 0.999

    angle_ratios = [0.0, 0.499, 0.501, 1.499, 1.501]
    probes = [
        vector_at_cosine(centre, math.cos(ratio * math.acos(0.93)), rng).tolist()
        for ratio in angle_ratios
    ]
    probes = spark.createDataFrame(
        enumerate([*probes, [1.0, 2.0]]), "n int, vector array<double>"
    )
    assigned_df = probes.select(
        "n", assign_clique("vector", [centre], 0.93).alias("clique")
    )
    assert values(assigned_df) == list(enumerate([0, 0, FRINGE, FRINGE, None, None]))


def test_counts_edges_in_dense_cluster_with_billions_of_pairs(spark):
    cluster_size = 100_000
    noisy_embedding = F.array(*(axis + F.rand(seed=axis) for axis in range(16))).alias(
        "embedding"
    )
    result_df = embedding_components(
        spark.range(cluster_size).select(F.col("id").alias("vec_id"), noisy_embedding)
    )
    assert values(result_df.groupBy("n_links", "component_id").count()) == [
        (cluster_size - 1, 0, cluster_size)
    ]


def test_handles_edge_case_vectors(spark):
    rows = [
        (1, [1.0, 2.0], 0),
        (1, [1.0, 2.0], 0),
        (2, [1e300, 2e300], 0),
        (3, [1e-300, 2e-300], 0),
        (4, [1.0, 2.0], 1),
        (5, [1.0, 2.0, 0.0], 0),
        (None, [1.0, 2.0], 0),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    singleton_rows = [(10 + n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    singleton_rows += [(30, [1.0, 2.0], None), (31, [1.0, 2.0], None)]
    embeddings_df = spark.createDataFrame(
        rows + singleton_rows, "vec_id long, embedding array<double>, label int"
    )

    assert values(
        embedding_components(with_conflicting_columns(embeddings_df), within="label")
    ) == [
        (None, 0, None, True),
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (3, 3, 1, False),
        (4, 0, 4, True),
        (5, 0, 5, True),
        *((vec_id, 0, vec_id, True) for vec_id, _, _ in singleton_rows),
    ]


@pytest.mark.parametrize("vector_count", [0, 10**6, 10**9])
def test_pairs_at_threshold_share_a_bucket_across_corpus_sizes(vector_count):
    rng = np.random.default_rng(4)
    hashing = SignHashing.for_recall(vector_count, threshold=0.93, recall=0.999)
    vectors = random_unit_vectors(3000, rng)
    near_duplicates = [vector_at_cosine(vector, 0.93, rng) for vector in vectors]
    collisions = hashing.keys(np.array(vectors)) == hashing.keys(
        np.array(near_duplicates)
    )
    assert collisions.any(axis=1).mean() >= 0.995


def test_sketch_filter_keeps_all_pairs_at_threshold_with_few_false_positives():
    rng = np.random.default_rng(5)
    hashing = SignHashing.for_recall(1500, threshold=0.93, recall=0.999)
    vectors = random_unit_vectors(1000, rng)
    vectors += [vector_at_cosine(vector, 0.93, rng) for vector in vectors[500:]]
    is_candidate = hashing.has_partner(hashing.sketches(np.array(vectors)))
    assert is_candidate[500:].all() and is_candidate[:500].mean() < 0.02


def test_empty_table_returns_no_rows(spark, empty_dir):
    assert embedding_near_duplicates(spark, empty_dir).collect() == []
