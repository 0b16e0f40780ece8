"""Tests that embedding deduplication has no false positives and high recall against an all-pairs comparison."""

import math

import numpy as np
import pytest

from mapslice.llm import queries
from mapslice.llm.embedding_dedup import learn_rotation, find_near_duplicate_vectors
from mapslice.llm.linking import BLOCK_ROWS_CONF_KEY
from mapslice.llm.tables import read_embeddings
from mapslice.runtime import literal_table
from tests.compare import assert_same_rows
from tests.llm.brute_force import min_component_ids
from tests.llm.corpora import with_clashing_columns

FIELDS = "vec_id bigint, embedding array<float>, label int"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def perturb_vectors(
    rng, base: np.ndarray, min_cosine: float, max_cosine: float
) -> np.ndarray:
    """Return one vector per row of ``base``, with a cosine similarity to that row within the given bounds."""
    noise = rng.normal(size=base.shape)
    cosines = rng.uniform(min_cosine, max_cosine, (len(base), 1))
    return cosines * base + np.sqrt(1 - cosines**2) * unit(
        noise - base * np.sum(noise * base, axis=1, keepdims=True)
    )


def cosine_adjacency(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    unit_vectors = unit(vectors.astype(np.float32).astype(float))
    return (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )


def collect_near_duplicates(
    spark, vectors: np.ndarray, labels: np.ndarray, **options
) -> list:
    embeddings_df = literal_table(
        spark, zip(range(len(labels)), vectors.tolist(), labels.tolist()), FIELDS
    )
    return sorted(find_near_duplicate_vectors(embeddings_df, **options).collect())


@pytest.mark.parametrize("dimensions, shift", [(64, 0.0), (200, 1.2), (3, 0.0)])
def test_recall_of_pairs_near_threshold(spark, dimensions, shift):
    rng = np.random.default_rng(dimensions)
    base = unit(rng.normal(size=(1000, dimensions)) + shift)
    vectors = np.vstack([base, 5 * perturb_vectors(rng, base, 0.92, 0.945)])
    labels = np.tile(rng.integers(3, size=1000), 2)
    rows = collect_near_duplicates(spark, vectors, labels, sample_rows=1000)
    adjacency = cosine_adjacency(vectors, labels)
    link_counts = np.array([row.n_links for row in rows])
    assert np.all(link_counts <= adjacency.sum(axis=1))
    assert link_counts.sum() >= 0.97 * adjacency.sum()
    component_ids = min_component_ids(list(range(len(rows))), adjacency)
    assert all(
        component_ids[row.component_id] == component_ids[row.vec_id] for row in rows
    )


def test_dense_cluster_spanning_tiles_counts_each_link_once(spark, settings):
    settings({BLOCK_ROWS_CONF_KEY: "50"})
    rng = np.random.default_rng(0)
    background = unit(rng.normal(size=(600, 64)))
    cluster = perturb_vectors(rng, np.tile(background[0], (300, 1)), 0.997, 1)
    vectors = np.vstack([background, cluster, cluster[:20]])
    labels = np.zeros(920, int)
    adjacency = cosine_adjacency(vectors, labels)
    component_ids = min_component_ids(list(range(920)), adjacency)
    expected = [
        (n, int(adjacency[n].sum()), component_ids[n], component_ids[n] == n)
        for n in range(920)
    ]
    assert_same_rows(collect_near_duplicates(spark, vectors, labels), expected)


def test_handles_edge_case_rows(spark):
    valid = [1.0, 2.0, 3.0]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None, 3.0],
        [1.0, math.nan, 3.0],
        [1.0, math.inf, 3.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, valid, None),
        (21, valid, None),
        (22, valid, 2),
        (23, [*valid, 0.0], 1),
        (24, [1.0] * 50_000, 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (31, valid, 1),
        (31, valid, 1),
        (None, valid, 1),
        (32, [1e37, 2e37, 3e37], 1),
        (33, [1e-40, 2e-40, 3e-40], 1),
    ]
    expected += [
        (31, 4, 31, True),
        (31, 4, 31, True),
        (None, 4, 31, False),
        (32, 4, 31, False),
        (33, 4, 31, False),
    ]
    assert_same_rows(
        find_near_duplicate_vectors(
            with_clashing_columns(literal_table(spark, rows, FIELDS))
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(literal_table(spark, [], FIELDS)).collect() == []


def test_learned_rotation_reduces_quantisation_error():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2000, 16)) * np.geomspace(3, 0.1, 16)
    rotated = [
        points @ learn_rotation(points, np.eye(16), n_steps) for n_steps in (0, 200)
    ]
    error_before, error_after = (
        np.sum((np.sign(vectors) - vectors) ** 2) for vectors in rotated
    )
    assert error_after < 0.8 * error_before
    assert np.all(np.abs((rotated[1] > 0).mean(axis=0) - 0.5) < 0.05)


def test_sample_embeddings_match_brute_force(spark, data_dir):
    ids, vectors, labels = zip(*read_embeddings(spark, data_dir).collect())
    adjacency = cosine_adjacency(np.array(vectors), np.array(labels))
    component_ids = min_component_ids(list(ids), adjacency)
    expected = [
        (n, int(row.sum()), min_id, n == min_id)
        for n, row, min_id in zip(ids, adjacency, component_ids)
    ]
    assert_same_rows(queries.deduplicate_embeddings(spark, data_dir), expected)
