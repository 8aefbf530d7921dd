"""Clusters of vectors around moving centroids, with distances in whole numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLUSTERS, ROUNDS, SCALE, SEED = 40, 5, 256, 2
DIMENSIONS, LEADING = 64, 16  # components of a vector, and rotated coordinates that are stored
LARGEST = 1 << 26  # components must lie below it, so that squared distances fit 64 bits
ROWS = 4096  # vectors compared at once


def whole_vectors(vectors: DataFrame, vec_id: str, embedding: str, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``x``, the components times ``scale``, rounded down. Other vectors than whole ones are left out."""
    usable = F.forall(embedding, lambda v: F.coalesce(F.abs(v.cast("double")) < LARGEST / scale, F.lit(False)))
    return vectors.where((F.size(embedding) == dimensions) & usable).select(
        F.col(vec_id).alias("vec_id"), F.transform(embedding, lambda v: F.floor(v.cast("double") * scale).cast("int")).alias("x"))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return np.asarray(lists.flatten()).reshape(-1, width)


def summed(rows: DataFrame, add_up, kind: str) -> dict[int, float]:
    """Let each task add up arrays of a fixed length over its batches, and Spark the tasks' arrays."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(add_up, batches), 0)
        if not np.isscalar(total):
            yield pa.record_batch([np.arange(len(total), dtype=np.int32), total], ["i", "v"])

    sums = rows.mapInArrow(run, f"i int, v {kind}").groupBy("i").agg(F.sum(F.col("v").cast("decimal(38,0)" if kind == "long" else kind)))
    return {i: v for i, v in sums.collect()}


class Rotation:
    """Turns vectors so that the first coordinates tell most about distances (principal components)."""

    def __init__(self, whole: DataFrame, dimensions: int, leading: int):
        def moments(batch: pa.RecordBatch) -> np.ndarray:
            x = _matrix(batch.column(0), dimensions).astype(np.float64)
            return np.concatenate([[len(x)], x.sum(0), (x.T @ x).ravel()])

        sums = summed(whole.select("x"), moments, "double")
        flat = np.array([sums.get(i, 0.0) for i in range(1 + dimensions + dimensions ** 2)])
        self.mean = flat[1:dimensions + 1] / max(flat[0], 1)
        spread = flat[dimensions + 1:].reshape(dimensions, dimensions) / max(flat[0], 1) - np.outer(self.mean, self.mean)
        self.axes, self.leading = np.linalg.eigh(spread)[1][:, ::-1], leading

    def project(self, x: np.ndarray) -> np.ndarray:
        """The leading coordinates and the length of the rest."""
        turned = (x - self.mean) @ self.axes
        rest = np.sqrt((turned[:, self.leading:] ** 2).sum(1))
        return np.column_stack([turned[:, :self.leading], rest])


def nearest(x: np.ndarray, seen: np.ndarray, centroids: np.ndarray, centroids_seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and the squared distance; of equally near ones the first.

    ``seen`` are the vectors' projections. Between projections the distance is never larger than between the vectors:
    the leading coordinates count in full, and the rests differ by at least the difference of their lengths. So only
    centroids whose projection is no farther than the best distance so far are compared, in whole numbers.
    """
    squares = (seen ** 2).sum(1)[:, None] + (centroids_seen ** 2).sum(1)
    least = squares - 2 * seen @ centroids_seen.T - 1e-9 * squares - 1e-6  # less than rounding can add
    cluster = least.argmin(1)
    distance = ((x - centroids[cluster]) ** 2).sum(1)
    for j in range(len(centroids)):
        rows = np.flatnonzero(least[:, j] <= distance)
        d = ((x[rows] - centroids[j]) ** 2).sum(1)
        closer = (d < distance[rows]) | ((d == distance[rows]) & (j < cluster[rows]))
        cluster[rows[closer]], distance[rows[closer]] = j, d[closer]
    return cluster, distance


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE, seed: int = SEED,
                    vec_id: str = "vec_id", embedding: str = "embedding", dimensions: int = DIMENSIONS,
                    leading: int = LEADING) -> DataFrame:
    """One row per vector: vec_id, cluster, distance (squared), cluster_inertia, inertia and centroid.

    Vectors are taken in whole numbers, ``scale`` times their components, rounded down. The first centroids are the
    vectors whose ids have the smallest SHA-256 (of ``seed:id``). Each round assigns every vector to the nearest
    centroid, the first of equally near ones, and moves each centroid to its vectors' mean, rounded down; one without
    vectors stays. Inertias are distances summed over the cluster and over all.

    Vectors that are null, have another length, or hold a null, a non-finite or a huge component (``LARGEST``) are left
    out. Repeated rows count each time. A null id never starts a cluster. With fewer vectors than clusters each starts
    one; an empty table gives an empty result. Other columns are ignored.

    Vectors stay where they are: tasks add up their own members of each cluster, and only sums reach the driver.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, vec_id, embedding, dimensions, scale)
    rotation = Rotation(whole, dimensions, leading)
    kind = whole.schema["vec_id"].dataType.simpleString()

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = rotation.project(_matrix(batch.column(1), dimensions))
            at = np.arange(len(seen) + 1, dtype=np.int32) * (leading + 1)
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(at, seen.ravel())], ["vec_id", "x", "seen"])

    stored = whole.mapInArrow(store, f"vec_id {kind}, x array<int>, seen array<double>").checkpoint()
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = stored.where("vec_id is not null").orderBy(order, "x").select("x").limit(clusters).collect()
    centroids = np.array([r["x"] for r in first], np.int64).reshape(-1, dimensions)

    def assign(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        x, seen = _matrix(batch.column(1), dimensions).astype(np.int64), _matrix(batch.column(2), leading + 1)
        known = rotation.project(centroids)
        for at in range(0, len(x), ROWS):
            part = x[at:at + ROWS]
            yield part, *nearest(part, seen[at:at + ROWS], centroids, known)

    for _ in range(rounds if len(centroids) else 0):
        now = centroids

        def members(batch: pa.RecordBatch) -> np.ndarray:
            total = np.zeros((len(now), dimensions + 1), np.int64)  # of each cluster: vectors and their sum
            for x, cluster, _ in assign(batch, now):
                np.add.at(total, cluster, np.column_stack([np.ones(len(x), np.int64), x]))
            return total.ravel()

        sums = summed(stored, members, "long")
        flat = [int(sums.get(i, 0)) for i in range(len(now) * (dimensions + 1))]
        rows = [flat[i:i + dimensions + 1] for i in range(0, len(flat), dimensions + 1)]
        centroids = np.array([[v // n for v in total] if n else old for (n, *total), old in zip(rows, now.tolist())], np.int64)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(assign(batch, centroids))
            if found:
                yield pa.record_batch([batch.column(0), np.concatenate([c for _, c, _ in found]).astype(np.int32),
                                       np.concatenate([d for _, _, d in found])], ["vec_id", "cluster", "distance"])

    # Without a centroid there is no vector with an id to start from.
    labelled = stored.where(F.lit(len(centroids) > 0)).mapInArrow(
        label, f"vec_id {kind}, cluster int, distance long").checkpoint()
    inertia = {r["cluster"]: r["d"] for r in labelled.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    about = spark.createDataFrame([(j, d, sum(inertia.values()), centroids[j].tolist()) for j, d in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return labelled.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
