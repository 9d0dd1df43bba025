"""Test embedding grouping against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from loanlens.llm import queries
from loanlens.llm.collisions import CollisionTest, random_lines, normalize_vectors
from loanlens.llm.embeddings import group_similar_embeddings
from tests.llm.corpora import connected_components, read_sample_column
from tests.support import assert_same_rows, sample_export

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def random_vectors_at_cosine(rng, vectors, cosine):
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def reference_groups(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1)
    roots = connected_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    degrees = (adjacency | adjacency.T).sum(axis=1).tolist()
    return [(n, degree, roots[n], roots[n] == n) for n, degree in enumerate(degrees)]


def test_collision_counts_match_brute_force():
    vectors = normalize_vectors(np.random.default_rng(0).normal(size=(400, 8)))
    lsh = CollisionTest.calibrated(0.95, 0.99, n_lines=16, seed=0)
    projected = vectors @ random_lines(8, 16, 0).T
    collides = np.abs(projected[:, None] - projected) <= lsh.half_window
    for n in (255, 256, 400):
        assert np.array_equal(
            lsh.collisions(vectors, vectors[:n]), collides[:, :n].sum(axis=2)
        )


@pytest.mark.parametrize("recall", [0.8, 0.99])
def test_collision_threshold_meets_recall_with_few_false_positives(recall):
    rng = np.random.default_rng(1)
    candidate_masks = []
    for seed in range(20):
        vectors = normalize_vectors(rng.normal(size=(200, 64)))
        lsh = CollisionTest.calibrated(0.95, recall, n_lines=32, seed=seed)
        neighbours = random_vectors_at_cosine(rng, vectors, 0.95)
        candidate_masks.append(
            lsh.collisions(vectors, neighbours) >= lsh.min_collisions
        )
    is_true_pair = np.eye(200, dtype=bool)
    assert recall - 0.005 <= np.array(candidate_masks)[:, is_true_pair].mean() < 1
    assert np.array(candidate_masks)[:, ~is_true_pair].mean() < 0.001


@pytest.mark.parametrize("cell_rows", [24, 1_000])
def test_groups_match_brute_force(frame, cell_rows):
    rng = np.random.default_rng(2)
    base = normalize_vectors(rng.normal(size=(120, 32)))
    chain = [base[:1]]
    for _ in range(12):
        chain.append(random_vectors_at_cosine(rng, chain[-1], 0.96))
    cluster_core = random_vectors_at_cosine(
        rng, np.repeat(base[1:2], 150, 0), rng.uniform(0.997, 1, (150, 1))
    )
    cluster_border = random_vectors_at_cosine(
        rng, np.repeat(base[1:2], 110, 0), rng.uniform(0.94, 0.99, (110, 1))
    )
    near_threshold = [
        random_vectors_at_cosine(rng, base[2:30], cosine)
        for cosine in (0.950001, 0.949999)
    ]
    duplicates = [cluster_core[:9], *[3 * base[5:6]] * 40]
    vectors = rng.permutation(
        np.vstack(
            [base, *chain, cluster_core, cluster_border, *near_threshold, *duplicates]
        )
    )
    df = frame(
        [(n, v, "x") for n, v in enumerate(vectors.tolist())],
        f"{EMBEDDINGS_SCHEMA}, node string",
    )
    actual = group_similar_embeddings(df, recall=1 - 1e-7, cell_rows=cell_rows)
    assert sorted(actual.collect()) == reference_groups(vectors)


def test_invalid_vectors_form_singleton_groups(frame):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = [*enumerate(invalid), (None, [1.0, 1.0]), (30, [1.0, 1.0, 0.0])]
    rows += [
        (20, [1e200, 1e200]),
        (21, [1e-200, 1e-200]),
        (22, [1.0, 1.0]),
        (22, [1.0, 1.0]),
    ]
    expected = [(n, 0, n, True) for n in (*range(len(invalid)), None, 30)]
    expected += [(n, 3, 20, n == 20) for n in (20, 21, 22, 22)]
    assert_same_rows(
        group_similar_embeddings(frame(rows, EMBEDDINGS_SCHEMA)).collect(), expected
    )


def test_empty_input_returns_no_rows(frame):
    assert group_similar_embeddings(frame([], EMBEDDINGS_SCHEMA)).isEmpty()


def test_sample_embedding_groups_match_brute_force(spark):
    vectors = read_sample_column("sf0.001", "embeddings", "embedding")
    actual = queries.embedding_duplicates(spark, sample_export("sf0.001")).collect()
    assert sorted(actual) == reference_groups(
        np.array([vectors[n] for n in range(len(vectors))])
    )
