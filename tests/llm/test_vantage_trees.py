"""Test vantage-point tree search against brute-force nearest-neighbor search."""

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm.jobs import find_nearest_embeddings
from martwright.llm.vantage_trees import build_forest, measure_recall, search_forest
from tests.llm.corpora import stored, table


def embeddings(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def find_neighbors_by_brute_force(
    rows: list[tuple], query_modulus: int, k: int = 5
) -> dict[tuple, float]:
    ids, vectors = map(np.array, zip(*rows))
    norms = np.linalg.norm(vectors, axis=1)
    neighbors = {}
    for query_idx in np.flatnonzero(ids % query_modulus == 0):
        scores = (vectors * vectors[query_idx]).sum(axis=1) / (norms * norms[query_idx])
        top_k = [i for i in np.lexsort((ids, -scores)) if i != query_idx][:k]
        neighbors |= {
            (ids[query_idx], rank, ids[i]): scores[i] for rank, i in enumerate(top_k, 1)
        }
    return neighbors


def test_relaxation_of_one_is_exact_and_larger_values_reduce_recall(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 6)) * 7
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = embeddings(spark, rows)
    forest = build_forest(vectors_df, 1000)
    queries_df = vectors_df.filter("vec_id % 10 = 0")

    exact_df = search_forest(forest, queries_df, 5, relaxation=1, block_queries=100)
    assert {row[:3]: row.score for row in exact_df.collect()} == pytest.approx(
        find_neighbors_by_brute_force(rows, 10), abs=1e-12
    )
    assert measure_recall(search_forest(forest, queries_df, 5), exact_df) >= 0.95
    assert (
        0.3
        < measure_recall(search_forest(forest, queries_df, 5, relaxation=50), exact_df)
        < 0.95
    )


def test_tree_group_and_query_block_sizes_do_not_change_neighbors(spark):
    vectors_df = embeddings(
        spark, enumerate(np.random.default_rng(2).normal(size=(2000, 6)).tolist())
    )
    forest = build_forest(vectors_df, 200)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    per_tree_results, grouped_results = (
        sorted(
            search_forest(
                forest, queries_df, 5, relaxation=50, block_queries=size
            ).collect()
        )
        for size in (1000, 20)
    )
    assert grouped_results == per_tree_results


def test_compares_only_valid_vectors_of_equal_dimension(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 0.0]),
        (3, [0.0, 1e-300]),
        (4, [1.0] * 3),
    ]
    vectors_df = embeddings(
        spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    assert sorted(
        search_forest(build_forest(vectors_df, 2), vectors_df, 5).collect()
    ) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, 0.0),
        (2, 1, 1, 1.0),
        (2, 2, 3, 0.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]


def test_job_meets_recall_target_with_exact_scores(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    expected = find_neighbors_by_brute_force(
        stored(source_dir, "embeddings", "vec_id", "embedding"), 50
    )
    actual = {
        row[:3]: row.score
        for row in find_nearest_embeddings(spark, source_dir).collect()
    }
    matched_keys = actual.keys() & expected.keys()
    assert len(actual) == len(expected)
    assert len(matched_keys) >= 0.9 * len(expected)
    assert all(
        actual[key] == pytest.approx(expected[key], abs=1e-12) for key in matched_keys
    )
