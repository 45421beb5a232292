import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_matches_reference_sql,
    reference_components,
    with_conflicting_columns,
)
from tests.support import index_by_key, values
from tradecredit.llm import queries
from tradecredit.llm.embedding_dedup import PigeonholeJoin, find_embedding_duplicates


def embeddings(spark, rows, element_type=pa.float32()):
    ids, vectors, labels = zip(*rows) if rows else ((), (), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(element_type)),
        "label": pa.array(labels, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


@pytest.mark.parametrize(
    ("dimensions", "join"),
    [
        (64, PigeonholeJoin()),
        (64, PigeonholeJoin(chunk_values=3000, sweep_rows=16)),
        (64, PigeonholeJoin(grid_axes=1)),
        (
            13,
            PigeonholeJoin(
                0.93, block_size=4, grid_axes=3, chunk_values=325, sweep_rows=7
            ),
        ),
    ],
    ids=["defaults", "small shared tiles", "coarse grid", "fine grid and small tiles"],
)
def test_edge_counts_and_components_match_brute_force(spark, dimensions, join):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(12, dimensions))
    cluster_ids = np.minimum(rng.integers(0, 18, 400), 11)
    # This noise level puts many pairs close to the similarity threshold.
    vectors = centroids[cluster_ids] + rng.normal(size=(400, dimensions)) * 0.29
    vectors = (vectors * rng.uniform(0.1, 9, (400, 1))).astype(np.float32)
    vectors[380:] = vectors[rng.integers(0, 5, 20)]
    labels = rng.integers(0, 2, 400)
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(400, dtype=bool)
    )
    roots = reference_components(range(400), np.argwhere(adjacency).tolist())
    assert 500 < adjacency.sum() and max(Counter(roots.values()).values()) < 200

    result_df = find_embedding_duplicates(
        embeddings(spark, list(zip(range(400), vectors, labels))), join
    )
    assert index_by_key(result_df, "vec_id", "n_links", "component_id", "kept") == {
        n: (adjacency[n].sum(), roots[n], roots[n] == n) for n in range(400)
    }


def test_grid_is_enabled_by_default_only_for_high_thresholds():
    assert [PigeonholeJoin(cosine).axes for cosine in (-1, 0.93, 0.99, 1)] == [
        0,
        0,
        1,
        1,
    ]
    assert PigeonholeJoin(0.93, grid_axes=2).axes == 2


def test_rotation_preserves_cosine_similarity():
    vectors = np.random.default_rng(0).normal(size=(2, 50))
    norms = np.linalg.norm(vectors, axis=1)
    left, right = PigeonholeJoin().blocks(vectors, norms).swapaxes(0, 1).reshape(2, -1)
    cosine = left @ right / np.linalg.norm(left) / np.linalg.norm(right)
    assert cosine == pytest.approx(vectors[0] @ vectors[1] / norms.prod(), abs=1e-4)


def test_invalid_vectors_are_unmatched_and_duplicate_rows_match_each_other(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1, 0], None),
        (21, [1, 0], None),
        (22, [1, 0, 0], 1),
        (23, [1, 0], 2),
    ]
    unmatched_ids = [row[0] for row in rows]
    rows += [
        (30, [1e30, 0], 1),
        (31, [1e-30, 0], 1),
        (31, [1e-30, 0], 1),
        (None, [1, 0], 1),
    ]
    result_df = find_embedding_duplicates(
        with_conflicting_columns(embeddings(spark, rows), "norm", "cell", "kept")
    )
    assert values(result_df) == [
        *((n, 0, n, True) for n in unmatched_ids),
        (30, 2, 30, True),
        (31, 2, 30, False),
        (31, 2, 30, False),
        (None, 0, None, True),
    ]


def test_preserves_float64_range_and_deduplicates_within_label(spark):
    rows = [
        (1, [1e100, 1e99], 1),
        (2, [1e-100, 0], 1),
        (3, [1e-100, 0], 2),
        (4, [0, 1], 1),
    ]
    result_df = find_embedding_duplicates(embeddings(spark, rows, pa.float64()))
    assert values(result_df) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(embeddings(spark, [])).collect() == []


def test_sample_matches_reference_sql(spark, sample):
    assert_matches_reference_sql(
        "embedding_classes", queries.embedding_classes(spark, sample), sample
    )


def test_float64_vectors_match_by_direction_at_extreme_magnitudes(spark):
    df = spark.sql(
        "SELECT vec_id, 0 AS label, array(x, y) AS embedding FROM VALUES (1, 1e200, 0e0),"
        " (2, 1e200, 0e0), (3, 1e-200, 1e-202), (4, 0e0, 1e300) AS vectors(vec_id, x, y)"
    )
    actual = (
        find_embedding_duplicates(df)
        .select("vec_id", "n_links", "component_id")
        .collect()
    )
    assert sorted(actual) == [(1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 0, 4)]
