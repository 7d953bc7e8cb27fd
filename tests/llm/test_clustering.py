"""Test pruned nearest-centroid search and k-means against a brute-force reference using Python integers."""

import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import clustering, jobs, jobs_sql
from riskloom.llm.clustering import VectorSpace, assign_clusters, fit_centroids, nearest
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    assert_same_rows,
    make_df,
    physical_plan,
    records,
    run_sql,
    write_with_source_schema,
)

SCHEMA = "vec_id bigint, embedding array<double>"


def reference_nearest_centroid(
    point: list[int], centroids: list[list[int]]
) -> tuple[int, int]:
    return min(
        (sum((x - c) ** 2 for x, c in zip(point, centroid)), n)
        for n, centroid in enumerate(centroids)
    )[::-1]


def quantize_vector(vector: list | None) -> list[int] | None:
    is_valid = (
        vector is not None
        and len(vector) == 3
        and all(x is not None and math.isfinite(x) for x in vector)
    )
    return [math.floor(256 * x) for x in vector] if is_valid else None


def reference_kmeans(rows: list[tuple], num_clusters: int) -> list[list[int]]:
    valid_points = [
        (key, quantize_vector(vector))
        for key, vector in rows
        if quantize_vector(vector)
    ]
    seed_candidates = sorted(
        (key is None, hashlib.sha256(f"2:{key}".encode()).hexdigest(), point)
        for key, point in valid_points
    )
    centroids = [point for *_, point in seed_candidates[:num_clusters]]
    for _ in range(5):
        clusters = [[] for _ in centroids]
        for _, point in valid_points:
            clusters[reference_nearest_centroid(point, centroids)[0]].append(point)
        centroids = [
            [sum(xs) // len(xs) for xs in zip(*members)] or previous
            for members, previous in zip(clusters, centroids)
        ]
    return centroids


SMALL_POINTS = st.lists(
    st.lists(st.integers(-2, 2), min_size=3, max_size=3), min_size=1, max_size=12
)


@settings(max_examples=300, deadline=None)
@given(
    SMALL_POINTS,
    SMALL_POINTS,
    st.sampled_from([1, 1001, 2**28 + 1, 2**59]),
    st.sampled_from([0, 10**8, 2**61]),
)
def test_nearest_centroid_is_exact_with_ties_at_any_magnitude(
    points, centroids, scale, offset
):
    points, centroids = (
        np.array(values) * scale + offset for values in (points, centroids)
    )
    actual = zip(*(values.tolist() for values in nearest(points, centroids)))
    assert list(actual) == [
        reference_nearest_centroid(point, centroids.tolist())
        for point in points.tolist()
    ]


@pytest.mark.parametrize(
    "pattern", [[1, 1, 1, 1], [1, -1, 1, -1]], ids=["by mean", "by deviation"]
)
def test_each_bound_prunes_most_distance_computations(monkeypatch, pattern):
    original_distances = clustering.squared_distances
    batch_sizes = []
    monkeypatch.setattr(
        clustering,
        "squared_distances",
        lambda a, b: batch_sizes.append(len(a)) or original_distances(a, b),
    )
    centroids = np.outer(np.random.default_rng(0).permutation(40) * 100, pattern)
    cluster_ids, _ = nearest(centroids + 1, centroids)
    assert cluster_ids.tolist() == list(range(40)) and sum(batch_sizes) < 40 * 40 / 5


@pytest.mark.parametrize("clusters", [6, 500])
def test_clusters_match_reference_on_edge_cases(spark, clusters):
    vectors = (
        np.random.default_rng(0).normal(size=(120, 3)).tolist()
        + [[-0.001, 0.0, 0.5]] * 60
        + [[1e12, 0.0, -3e9]]
    )
    vectors += [
        None,
        [],
        [1.0] * 9000,
        [1.0, None, 2.0],
        [1.0, math.nan, 2.0],
        [-math.inf, 1.0, 2.0],
    ]
    rows = [*enumerate(vectors), (0, vectors[0]), (None, [9.0, 9.0, 9.0])]
    df = with_conflicting_columns(
        make_df(spark, SCHEMA, rows), "cluster", "nearest", "vector", "ticket"
    )
    centroids = fit_centroids(df.repartition(5), VectorSpace(dimensions=3), clusters)
    assert centroids.points.tolist() == (expected := reference_kmeans(rows, clusters))

    assigned_df = assign_clusters(df, centroids)
    assert "Exchange" not in physical_plan(assigned_df) and len(
        actual := records(assigned_df)
    ) == len(rows)
    for row in actual:
        cluster, distance = (
            reference_nearest_centroid(point, expected)
            if (point := quantize_vector(row["embedding"]))
            else (None, None)
        )
        assert (row["cluster"], row["nearest"]) == (cluster, "mine")
        assert row["distance"] == (distance if point and distance < 2**63 else None)


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_sql(medium_dir, jobs_sql.EMBEDDING_CLUSTERS)
    assert_same_rows(records(jobs.embedding_clusters(spark, medium_dir)), expected)
    assert len({row["cluster"] for row in expected}) == 40


@pytest.mark.parametrize("vectors", [[], [None, [1.0]]], ids=["empty", "malformed"])
def test_job_returns_no_rows_without_valid_vectors(spark, small_dir, tmp_path, vectors):
    write_with_source_schema(
        small_dir,
        tmp_path,
        "embeddings",
        ({"vec_id": n, "embedding": v} for n, v in enumerate(vectors)),
    )
    assert records(jobs.embedding_clusters(spark, str(tmp_path))) == []


def test_sums_that_overflow_int64_are_null(spark, small_dir, tmp_path):
    write_with_source_schema(
        small_dir,
        tmp_path,
        "embeddings",
        ({"vec_id": n, "embedding": [n * 3e38] * 64} for n in (-1, 0, 1)),
    )
    result_df = jobs.embedding_clusters(spark, str(tmp_path), clusters=1).orderBy(
        "vec_id"
    )
    assert [(row["distance"], row["inertia"]) for row in records(result_df)] == [
        (None, None),
        (0, None),
        (None, None),
    ]
