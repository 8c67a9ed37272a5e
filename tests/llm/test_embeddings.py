import numpy as np
import pytest

from tests.llm.support import row_multiset, min_component_ids, read_parquet_rows, table
from wickwatch.llm import jobs
from wickwatch.llm.embeddings import SubspaceJoinConfig, find_embedding_clusters

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_clusters(rows, threshold=0.9):
    ids = [vec_id for vec_id, _ in rows]
    vectors = np.array([vector for _, vector in rows], np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= threshold
    np.fill_diagonal(adjacency, False)
    component_ids = min_component_ids(ids, np.argwhere(adjacency))
    return [
        (vec_id, int(degree), component_id, vec_id == component_id)
        for vec_id, degree, component_id in zip(
            ids, adjacency.sum(axis=1), component_ids
        )
    ]


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    rows = read_parquet_rows(sample_dir, "embeddings", "vec_id", "embedding")
    assert row_multiset(
        jobs.embedding_duplicates(spark, sample_dir).collect()
    ) == row_multiset(brute_force_clusters(rows))


@pytest.mark.parametrize(
    "dimension, join",
    [
        (64, SubspaceJoinConfig(cell_rows=50)),
        (
            11,
            SubspaceJoinConfig(
                threshold=0.93, block_width=3, cell_rows=40, sample_values=11 * 128 * 8
            ),
        ),
    ],
)
def test_clusters_near_threshold_match_brute_force(spark, dimension, join):
    rng = np.random.default_rng(dimension)
    centroids = rng.normal(size=(150, dimension))
    noisy_vectors = (
        centroids[rng.integers(150, size=700)]
        + rng.normal(size=(700, dimension)) * 0.33
    )
    near_duplicates = (
        centroids[0] * rng.uniform(0.5, 2, size=(400, 1))
        + rng.normal(size=(400, dimension)) * 1e-5
    )
    vectors = np.vstack(
        [noisy_vectors, near_duplicates, noisy_vectors[:50], noisy_vectors[:20]]
    ).astype(np.float32)
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors.tolist()))
    assert row_multiset(
        find_embedding_clusters(table(spark, EMBEDDINGS_SCHEMA, rows), join).collect()
    ) == row_multiset(brute_force_clusters(rows, join.threshold))


@pytest.mark.parametrize(
    "join", [SubspaceJoinConfig(), SubspaceJoinConfig(block_width=4, cell_rows=2500)]
)
def test_multi_tile_cells_match_brute_force(spark, join):
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(900, 32))
    noisy_vectors = (
        centroids[rng.integers(900, size=4001)] + rng.normal(size=(4001, 32)) * 0.33
    )
    large_cluster = centroids[0] + rng.normal(size=(700, 32)) * 0.3
    rows = list(
        enumerate(
            np.vstack([noisy_vectors, large_cluster, noisy_vectors[:30]])
            .astype(np.float32)
            .tolist()
        )
    )
    assert row_multiset(
        find_embedding_clusters(table(spark, EMBEDDINGS_SCHEMA, rows), join).collect()
    ) == row_multiset(brute_force_clusters(rows))


def test_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2, 10))
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
    rows += [
        (3, [1e300, 1e300]),
        (2, [1e-300, 1.1e-300]),
        (4, [1.0, 1.0]),
        (4, [1.0, 1.0]),
        (None, [2.0, 2.0]),
    ]
    expected += [
        (3, 4, 2, False),
        (2, 4, 2, True),
        (4, 4, 2, False),
        (4, 4, 2, False),
        (None, 4, 2, False),
    ]
    rows += [(4, [-1.0, 1.0]), (1, [1.0, 1.0, 0.0]), (5, [1.0, 1.0, 0.1]), (6, [7.0])]
    expected += [(4, 0, 4, True), (1, 1, 1, True), (5, 1, 1, False), (6, 0, 6, True)]
    result = find_embedding_clusters(
        table(spark, EMBEDDINGS_SCHEMA.replace("float", "double"), rows, clashing=True)
    )
    assert row_multiset(result.collect()) == row_multiset(expected)


def test_empty_table(spark):
    assert find_embedding_clusters(table(spark, EMBEDDINGS_SCHEMA, [])).count() == 0
