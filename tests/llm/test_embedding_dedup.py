"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

from collections import Counter

import numpy as np
import pytest

from airshed.llm.embedding_dedup import HashTables, find_near_duplicate_vectors
from tests.builders import INF, NAN
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    collect_as_dicts,
    find_component_roots,
    table,
    add_conflicting_columns,
)


def normalize_vectors(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def generate_pairs_with_cosine(
    cosine: float, n_pairs: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    base, noise = np.random.default_rng(seed).normal(size=(2, n_pairs, 64))
    base = normalize_vectors(base)
    orthogonal = normalize_vectors(
        noise - base * (noise * base).sum(axis=1, keepdims=True)
    )
    return base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("population", [50, 100_000])
def test_lsh_meets_target_recall_at_threshold_with_few_false_positives(population):
    hash_tables = HashTables.design(0.93, recall=0.99, population=population, seed=1)
    base_keys, neighbor_keys = map(
        hash_tables.keys, generate_pairs_with_cosine(0.93, 3000, seed=0)
    )
    assert (base_keys == neighbor_keys).any(axis=1).mean() > 0.98
    assert (base_keys[1:] == base_keys[:-1]).mean() < 2 / population


def test_default_recall_links_most_pairs_above_threshold_and_none_below(spark):
    matrix = np.vstack(
        [
            *generate_pairs_with_cosine(0.931, 300, seed=1),
            *generate_pairs_with_cosine(0.929, 300, seed=2),
        ]
    )
    actual = collect_as_dicts(
        find_near_duplicate_vectors(
            table(spark, enumerate(matrix.tolist()), EMBEDDINGS_SCHEMA)
        )
    )
    linked_ids = [row["vec_id"] for row in actual if row["n_links"]]
    assert len(linked_ids) > 0.97 * 600 and max(linked_ids) < 600


@pytest.mark.parametrize("block_size", [256, 20])
def test_link_counts_and_clusters_match_brute_force(spark, small_pieces, block_size):
    rng = np.random.default_rng(block_size)
    cluster_specs = ((150, 0.02), (60, 0.2), (60, 0.3), (40, 0), (100, 9))
    matrix = np.vstack(
        [
            rng.normal(size=16) + stddev * rng.normal(size=(n, 16))
            for n, stddev in cluster_specs
        ]
    )
    matrix = np.vstack([matrix, matrix[140:180], 4 * matrix[200:220]]).astype(
        np.float32
    )
    ids = rng.permutation(len(matrix)).tolist()
    labels = (rng.random(len(matrix)) < 0.2).astype(int)
    normalized = normalize_vectors(matrix.astype(float))
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = find_component_roots(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    expected = [
        (vec_id, n_links, roots[vec_id], vec_id == roots[vec_id])
        for vec_id, n_links in zip(ids, adjacency.sum(axis=1).tolist())
    ]

    rows = list(zip(ids, matrix.tolist(), labels.tolist()))
    invalid_vectors = [None, [], [0.0] * 16, [1.0, None], [1.0, NAN], [INF, 1.0]] * 2
    singletons = [
        *((vector, 0) for vector in invalid_vectors),
        *[(rows[0][1], None)] * 2,
        (rows[0][1] + [0.0], rows[0][2]),
    ]
    rows += [
        rows[0],
        (None, *rows[0][1:]),
        *((1000 + i, *singleton) for i, singleton in enumerate(singletons)),
    ]
    expected += [
        expected[0],
        (None, 0, None, True),
        *((1000 + i, 0, 1000 + i, True) for i in range(len(singletons))),
    ]
    vectors_df = add_conflicting_columns(
        table(spark, rows, EMBEDDINGS_SCHEMA), "n_links"
    )
    actual_df = find_near_duplicate_vectors(
        vectors_df, within="label", recall=1 - 1e-7, block_size=block_size
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_as_dicts(
            find_near_duplicate_vectors(
                table(spark, [], EMBEDDINGS_SCHEMA), within="label"
            )
        )
        == []
    )
