import numpy as np
import pytest

from inkmeter.llm.embedding_dedup import EmbeddingDedup, _assign_grid_cells
from inkmeter.llm.queries import embedding_components
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    brute_force_components,
    stored_rows,
    table,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def compute_expected_components(
    ids: list[int], vectors: np.ndarray
) -> dict[int, tuple[int, int]]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = (unit_vectors @ unit_vectors.T >= 0.95).tolist()
    return brute_force_components(ids, lambda a, b: is_similar[a][b])


def collect_components(components_df) -> dict[int, tuple[int, int]]:
    return {
        row.vec_id: (row.n_links, row.component_id) for row in components_df.collect()
    }


@pytest.mark.parametrize("dimensions", [3, 20, 64])
def test_clusters_near_threshold_match_brute_force(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(60, dimensions))[
        np.minimum(rng.integers(90, size=600), 59)
    ]
    vectors = (centroids + rng.normal(size=centroids.shape) * 0.23) * rng.uniform(
        0.1, 9, (600, 1)
    )
    dense_clusters = (
        centroids[rng.integers(3, size=300)] + rng.normal(size=(300, dimensions)) * 0.12
    )
    vectors = np.vstack([vectors, dense_clusters, dense_clusters[:20], vectors[:5]])
    embeddings_df = table(spark, list(enumerate(vectors.tolist())), SCHEMA).repartition(
        3
    )
    components_df = EmbeddingDedup(cell_rows=64, tile_rows=70).components(embeddings_df)
    assert collect_components(components_df) == compute_expected_components(
        list(range(len(vectors))), vectors
    )


def test_large_dense_cluster_scales_linearly(spark):
    """An all-pairs comparison of these vectors would need on the order of a hundred million 8x8 tiles."""
    embedding_expr = "transform(sequence(1, 16), n -> 1 + sin(id * n) / 20)"
    embeddings_df = spark.range(60_000).selectExpr(
        "id AS vec_id", f"{embedding_expr} AS embedding"
    )
    counts_df = (
        EmbeddingDedup(tile_rows=8)
        .components(embeddings_df)
        .groupBy("n_links", "component_id")
        .count()
    )
    assert_rows_equal(counts_df, [(59_999, 0, 60_000)])


@pytest.mark.parametrize("halvings", [0, 2, 7, 12])
def test_points_within_radius_are_colocated_in_a_home_cell(halvings):
    points = np.rint(np.random.default_rng(1).normal(0, 128, (400, 3)))
    row_indices, cells, is_home = _assign_grid_cells(points, 70**2, halvings, 128)
    home_cells = dict(zip(row_indices[is_home], cells[is_home]))
    assignments = set(zip(row_indices, cells))
    assert len(home_cells) == is_home.sum() == len(points)
    for a, b in np.argwhere(((points[:, None] - points) ** 2).sum(axis=2) <= 70**2):
        assert (a, min(home_cells[a], home_cells[b])) in assignments


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [1e300, 1e298]),
        (None, [1e-300, 0.0]),
        (12, [1.0, 0.0, 0.0]),
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, [*enumerate(invalid_vectors), *valid_rows], SCHEMA)
    )
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 12)
    ]
    expected += [
        (10, 3, 10, True),
        (10, 3, 10, True),
        (11, 3, 10, False),
        (None, 3, 10, False),
    ]
    assert_rows_equal(EmbeddingDedup().components(embeddings_df), expected)


def test_empty_table(spark):
    assert EmbeddingDedup().components(table(spark, [], SCHEMA)).collect() == []


def test_sample_data_matches_brute_force(spark, small_data):
    rows = stored_rows(small_data, "embeddings")
    expected = compute_expected_components(
        [row["vec_id"] for row in rows], np.array([row["embedding"] for row in rows])
    )
    assert collect_components(embedding_components(spark, small_data)) == expected
