"""Tests for projection-based nearest neighbour search, checked against brute force."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm import corpus
from tests.support.comparing import collect_sorted_tuples
from tests.support.rows import make_df
from tillhouse.llm import jobs
from tillhouse.llm.kd_tree import KdTree
from tillhouse.llm.neighbours import chi_square_quantile, find_nearest_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def validate_and_compute_recall(
    neighbours: list[tuple], embeddings: np.ndarray, k: int
) -> float:
    hits, query_ids = 0, range(0, len(embeddings), 20)
    for query_id in query_ids:
        scores = (embeddings * embeddings[query_id]).sum(axis=1)
        query_results = [row[1:] for row in neighbours if row[0] == query_id]
        ranks, ids, actual_scores = zip(
            *sorted(query_results, key=lambda row: (-row[2], row[1]))
        )
        assert ranks == tuple(range(1, k + 1)) and query_id not in ids
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        scores[query_id] = -math.inf
        hits += len(set(np.argsort(-scores, kind="stable")[:k]) & set(ids))
    return hits / k / len(query_ids)


def test_job_recall_is_at_least_90_percent(spark):
    data_dir = corpus.get_sample_data_dir("sf0.1")
    embeddings_table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    neighbours = collect_sorted_tuples(jobs.embedding_neighbours(spark, data_dir))
    assert (
        validate_and_compute_recall(
            neighbours, np.array(embeddings_table["embedding"].to_pylist()), 20
        )
        >= 0.9
    )


def test_recall_holds_across_regions_with_clusters_duplicates_and_varying_norms(
    shuffling_spark,
):
    rng = np.random.default_rng(7)
    embeddings = rng.normal(size=(12, 24))[rng.integers(12, size=3000)]
    embeddings = (embeddings + rng.normal(0, 0.3, embeddings.shape)) * rng.uniform(
        0.5, 1, (3000, 1)
    )
    embeddings[::3] = embeddings[np.linalg.norm(embeddings, axis=1).argmax()]
    embeddings = embeddings.astype(np.float32).astype(float)
    vectors_df = make_df(
        shuffling_spark, enumerate(embeddings.tolist()), VECTORS_SCHEMA
    ).repartition(3)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), rows_per_task=200
    )
    assert (
        validate_and_compute_recall(
            collect_sorted_tuples(neighbours_df), embeddings, 10
        )
        >= 0.9
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (4, [-1.0, 0.0]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = corpus.with_conflicting_columns(make_df(spark, rows, VECTORS_SCHEMA))
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 1 OR vec_id >= 10")
    )
    assert collect_sorted_tuples(neighbours_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_empty_vectors_or_queries_return_no_rows(spark):
    single_row_df = make_df(spark, [(1, [1.0])], VECTORS_SCHEMA)
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    assert (
        find_nearest_neighbours(empty_df, single_row_df).isEmpty()
        and find_nearest_neighbours(single_row_df, empty_df).isEmpty()
    )


def test_kd_tree_yields_all_points_in_distance_order():
    rng = np.random.default_rng(8)
    points = np.vstack([rng.normal(size=(2000, 3)), np.ones((100, 3))])
    tree = KdTree(points, leaf_size=16)
    query = rng.normal(size=3)
    distances = ((tree.points - query) ** 2).sum(axis=1)
    seen = []
    for indices, lower_bound in tree.nearest_first(query):
        seen.extend(indices)
        assert (np.delete(distances, seen) >= lower_bound - 1e-12).all()
    assert distances[seen] == pytest.approx(np.sort(distances))
    assert (np.diff(tree.leaves_of(tree.points)) >= 0).all()


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.99, 12) == pytest.approx(26.217, abs=1e-3)
