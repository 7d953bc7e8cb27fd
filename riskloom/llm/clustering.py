"""Exact k-means on vectors of whole numbers, with equal-average equal-variance search (Lee and Chen, 1995).

Split a vector of ``d`` components into its mean and what is left, whose length is its deviation. Two vectors are then
at least ``d * (difference of means)**2 + (difference of deviations)**2`` apart, squared. With the centroids sorted by
mean, a search goes outward from the vector's own mean and stops when the first term alone exceeds its best distance.
It skips any centroid for which both terms do, and measures the rest in integers. So results are the same on any
cluster, to the last unit.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    forall,
    lit,
    sha2,
    when,
)

from riskloom.functions.columns import named
from riskloom.llm.frames import unique_column_name
from riskloom.models.predictors import arrow_to_matrix
from riskloom.runtime import BROADCAST_BYTES, collect_bounded

_MAX_COMPONENT = 2.0**62
_MAX_INT64 = 2**63 - 1
# Lower bounds are computed in floating point, so each is relaxed by this fraction of the squared norms involved.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class VectorSpace:
    """Validation and quantisation settings for the vectors in ``column``.

    A valid vector has exactly ``dimensions`` finite components. Each component ``x`` is quantised to
    ``floor(scale * x)`` and clipped to the range from -2**62 to 2**62.
    """

    column: str = "embedding"
    dimensions: int = 64
    scale: int = 256

    def holds(self) -> Column:
        """Return whether each row's vector is valid. Null vectors and vectors with a null component are invalid."""
        vector = named(self.column)
        is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
        return coalesce((array_size(vector) == self.dimensions) & is_finite, lit(False))

    def points(self, vectors: pa.ListArray) -> np.ndarray:
        """Vectors of the space as a matrix of whole numbers."""
        limit = _MAX_COMPONENT / self.scale
        values = np.clip(
            arrow_to_matrix(vectors, self.dimensions).astype(float), -limit, limit
        )
        return np.floor(self.scale * values).astype(np.int64)


@dataclass(frozen=True, eq=False)
class Centroids:
    """Cluster centroids, with one row of ``points`` per cluster, indexed by cluster id."""

    space: VectorSpace
    points: np.ndarray


def fit_centroids(
    rows: DataFrame,
    space: VectorSpace = VectorSpace(),
    clusters: int = 40,
    iterations: int = 5,
    seed: int = 2,
    id_column: str = "vec_id",
) -> Centroids:
    """Fit centroids with Lloyd's algorithm. Each iteration is one scan and shuffles only per-cluster partial sums.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<id>``, in that order; null ids sort
    last and ties are broken by vector. Each iteration moves a centroid to the floor of its cluster's mean, and leaves
    the centroids of empty clusters unchanged. Rows that are invalid for ``space`` are ignored, and duplicate rows are
    all counted. With fewer vectors than ``clusters`` there is one centroid per vector, so an empty input yields none.
    Only the vector and id columns are read.
    """
    if not 0 < 8 * clusters * space.dimensions <= BROADCAST_BYTES:
        raise ValueError(
            f"there must be centroids, and they must fit in {BROADCAST_BYTES} bytes"
        )
    sort_key = sha2(concat(lit(f"{seed}:"), named(id_column).cast("string")), 256)
    vectors = rows.filter(space.holds()).select(
        named(space.column).alias("vector"), sort_key.alias("ticket")
    )
    initial = (
        vectors.orderBy(asc_nulls_last("ticket"), "vector").limit(clusters).toArrow()
    )
    centroids = Centroids(space, space.points(initial["vector"].combine_chunks()))
    for _ in range(iterations if len(initial) else 0):
        partial_sums = vectors.select("vector").mapInArrow(
            partial(_partial_cluster_sums, centroids),
            "cell bigint, total decimal(38, 0), size bigint",
        )
        totals = partial_sums.groupBy("cell").agg(
            F.sum("total").alias("total"), F.sum("size").alias("size")
        )
        points = centroids.points.copy()
        for row in collect_bounded(totals, points.size, "components of centroids"):
            points.flat[row["cell"]] = int(row["total"]) // row["size"]
        centroids = replace(centroids, points=points)
    return centroids


def assign_clusters(rows: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the nearest ``cluster`` and the squared ``distance`` to it, without a shuffle. Ties go to the lowest id.

    Both are null if the row's vector is invalid or there are no centroids. The distance is also null if it overflows
    64 bits. Existing columns with these names are replaced, and all others are preserved.
    """

    @arrow_udf("cluster int, distance bigint")
    def find_nearest(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        cluster = np.zeros(len(is_valid), dtype=np.int32)
        distance = np.full(len(is_valid), -1)
        if is_valid.any():
            cluster[is_valid], exact_distance = nearest(
                centroids.space.points(vectors.drop_null()), centroids.points
            )
            distance[is_valid] = np.where(
                exact_distance <= _MAX_INT64, exact_distance, -1
            )
        arrays = pa.array(cluster, mask=~is_valid), pa.array(
            distance, mask=distance < 0
        )
        return pa.StructArray.from_arrays(arrays, ["cluster", "distance"])

    space = centroids.space
    temp_col = unique_column_name(rows, "nearest")
    assigned = rows.withColumn(
        temp_col,
        find_nearest(
            when(space.holds() & (len(centroids.points) > 0), named(space.column))
        ),
    )
    return assigned.withColumns(
        {field: col(temp_col)[field] for field in ("cluster", "distance")}
    ).drop(temp_col)


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid and squared distance. Each search step is vectorised across points."""
    (point_means, point_deviations), (means, deviations) = _moments(points), _moments(
        centroids
    )
    tolerance = _ROUNDING_TOLERANCE * (
        point_means**2 + point_deviations**2 + np.max(means**2 + deviations**2)
    )
    order = np.argsort(means, kind="stable")
    sorted_means = np.concatenate([[-np.inf], means[order], [np.inf]])
    above = sorted_means.searchsorted(point_means)
    below = above - 1

    dtype = _overflow_safe_dtype(points, centroids)
    points, centroids, active = (
        points.astype(dtype),
        centroids.astype(dtype),
        np.arange(len(points)),
    )
    best = np.full(len(points), -1)
    distance = np.zeros(len(points), dtype=dtype)
    cutoff = np.full(len(points), np.inf)
    while len(active):
        mean = point_means[active]
        gap_below = mean - sorted_means[below[active]]
        gap_above = sorted_means[above[active]] - mean
        mean_bound = np.minimum(gap_below, gap_above) ** 2
        remaining = np.flatnonzero(mean_bound <= cutoff[active])
        active = active[remaining]
        mean_bound = mean_bound[remaining]
        step_up = (gap_above < gap_below)[remaining]
        centroid = order[np.where(step_up, above[active], below[active]) - 1]
        above[active] += step_up
        below[active] -= ~step_up

        is_candidate = (
            mean_bound + (point_deviations[active] - deviations[centroid]) ** 2
            <= cutoff[active]
        )
        point = active[is_candidate]
        centroid = centroid[is_candidate]
        new_distance = squared_distances(points[point], centroids[centroid])
        is_better = (
            (best[point] < 0)
            | (new_distance < distance[point])
            | ((new_distance == distance[point]) & (centroid < best[point]))
        )
        point = point[is_better]
        best[point], distance[point] = centroid[is_better], new_distance[is_better]
        cutoff[point] = new_distance[is_better].astype(float) + tolerance[point]
    return best, distance


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact row-wise squared Euclidean distances."""
    difference = left - right
    return np.einsum("ij,ij->i", difference, difference)


def _moments(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's mean, scaled by the square root of the number of dimensions, and its deviation."""
    mean = points.mean(axis=1, dtype=float)
    return mean * np.sqrt(points.shape[1]), np.linalg.norm(
        points - mean[:, None], axis=1
    )


def _overflow_safe_dtype(points: np.ndarray, centroids: np.ndarray) -> type:
    """Return ``int64`` if no squared distance can overflow it, otherwise ``object`` for arbitrary precision."""
    max_difference = int(np.abs(points).max(initial=0)) + int(np.abs(centroids).max())
    return np.int64 if points.shape[1] * max_difference**2 <= _MAX_INT64 else object


def _partial_cluster_sums(
    centroids: Centroids, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the flat index (``cell``), sum and count for each component of this partition's non-empty clusters."""
    totals = np.zeros(centroids.points.shape, dtype=object)
    sizes = np.zeros(centroids.points.shape, dtype=np.int64)
    for batch in batches:
        points = centroids.space.points(batch.column(0))
        cluster, _ = nearest(points, centroids.points)
        order = np.argsort(cluster)
        present, starts, counts = np.unique(
            cluster[order], return_index=True, return_counts=True
        )
        totals[present] += np.add.reduceat(
            points[order].astype(_overflow_safe_dtype(points, centroids.points)), starts
        )
        sizes[present] += counts[:, None]
    cells = np.flatnonzero(sizes)
    columns = (
        cells,
        pa.array(totals.flat[cells].tolist(), pa.decimal128(38)),
        sizes.flat[cells],
    )
    yield pa.record_batch(list(columns), ["cell", "total", "size"])
