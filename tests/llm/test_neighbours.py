import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from docfacts.llm import neighbours, queries
from docfacts.llm.neighbours import HashFamily, calibrate, nearest_neighbours
from tests.llm.corpora import with_conflicting_columns
from tests.support import make_df, tuples

SCHEMA = "vec_id long, embedding array<float>"


def check_and_compute_recall(neighbours_df, matrix, query_ids, k):
    """Validate the ranking and scores of all results, then return recall@k."""
    results, n_hits = sorted(tuples(neighbours_df)), 0
    for query_id in query_ids:
        scores = (matrix.astype(float) * matrix[query_id]).sum(axis=1)
        _, ranks, ids, actual_scores = zip(
            *(row for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, k + 1)) and query_id not in ids
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        assert list(ids) == sorted(ids, key=lambda vec_id: (-scores[vec_id], vec_id))
        scores[query_id] = -math.inf
        n_hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:k]))
    assert len(results) == k * len(query_ids)
    return n_hits / len(results)


def make_clustered_vectors(n):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(40, 24))[rng.integers(40, size=n)] + 0.2 * rng.normal(
        size=(n, 24)
    )
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def test_job_reaches_90_percent_recall(spark, data_root):
    table = pq.read_table(f"{data_root}/sf0.1/embeddings.parquet").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    neighbours_df = queries.embedding_neighbours(spark, f"{data_root}/sf0.1")
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        check_and_compute_recall(neighbours_df, matrix, range(0, len(matrix), 20), 20)
        >= 0.9
    )


def test_recall_with_varying_norms_skew_and_small_tiles(spark, at_scale, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_COMPONENTS", 24 * 400)
    monkeypatch.setattr(neighbours, "HOT_CELL_FACTOR", 0.4)
    matrix = make_clustered_vectors(1500) * np.random.default_rng(1).uniform(
        0.2, 5, (1500, 1)
    ).astype(np.float32)
    matrix[::3] = 4 * make_clustered_vectors(1)
    vectors_df = make_df(spark, SCHEMA, enumerate(matrix.tolist()))
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 5 = 0"), 10, calibration_queries=100
    )
    assert check_and_compute_recall(neighbours_df, matrix, range(0, 1500, 5), 10) >= 0.9


def test_probes_scan_small_fraction_of_clustered_vectors(spark):
    matrix = make_clustered_vectors(4000)
    vectors_df = make_df(
        spark, "vec_id long, vector array<float>", enumerate(matrix.tolist())
    )
    family = calibrate(
        vectors_df,
        vectors_df.toDF("query_id", "vector"),
        10,
        HashFamily(4000, 24, 1.0, 8),
        0.95,
        100,
    )
    buckets = family.buckets(matrix)
    scanned_fractions = [
        (buckets[:, :, None] == keys).any(axis=(1, 2)).mean()
        for keys in family.probes(matrix[:50])
    ]
    assert np.mean(scanned_fractions) < 0.3


def test_probes_start_at_query_bucket_and_decrease_in_hit_rate():
    family = HashFamily(1, 16, 1.0, n_tables=4, n_functions=8, n_probes=40)
    rng = np.random.default_rng(0)
    query_vectors = rng.normal(size=(3000, 16))
    query_vectors, nearby_vectors = (
        m / np.linalg.norm(m, axis=1, keepdims=True)
        for m in (query_vectors, rng.normal(query_vectors, 0.6))
    )
    probes = family.probes(query_vectors)
    assert (probes[..., 0] == family.buckets(query_vectors)).all()
    hit_counts = (
        (probes == family.buckets(nearby_vectors)[..., None])
        .sum(axis=(0, 1))
        .reshape(5, 8)
        .sum(axis=1)
    )
    assert (np.diff(hit_counts) < 0).all()


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [2.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (3, [-1.0, 0.0, 9.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, SCHEMA, [*rows, *enumerate(invalid_vectors, 10)])
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert sorted(tuples(neighbours_df)) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]
    empty_df = make_df(spark, SCHEMA, [])
    assert nearest_neighbours(empty_df, vectors_df, 3).isEmpty()
    assert nearest_neighbours(vectors_df, empty_df, 3).isEmpty()
