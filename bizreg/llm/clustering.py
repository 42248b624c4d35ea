"""Exact integer k-means whose comparisons are filtered by n-simplex projection.

A few pivots span a simplex. A vector's distances to the pivots place it as the
simplex's apex: one coordinate per pivot, the last one its height above the
base. The distance of two apexes is a lower bound of the distance of the two
vectors, and with one height turned over an upper bound. Distances to the pivots
are computed once and stored; in every round the bounds discard most centroids,
and only the few left are compared, component by component, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizreg.llm.work_tables import stored

DIMENSIONS = 64
SCALE = 256
LARGEST = 1 << 27  # squared distances of components up to this size fit 64 bits
CLUSTERS = 40
ROUNDS = 5
PIVOTS = 10
_SLACK = 1e-7  # far above the bounds' rounding error, relative to the coordinates


class Simplex:
    """A base simplex of pivots, chosen one by one as the point highest above those before it."""

    def __init__(self, points: np.ndarray, pivots: int = PIVOTS) -> None:
        chosen, base = [0], np.zeros((1, 0))
        while len(chosen) < pivots:
            apexes = _apexes(squared_distances(points, points[chosen]), base)
            best = int(apexes[:, -1].argmax())
            if apexes[best, -1] <= 1e-3 * max(1.0, np.abs(apexes).max()):
                break  # the points lie in the plane of these pivots
            base = np.vstack([np.pad(base, ((0, 0), (0, 1))), apexes[best]])
            chosen.append(best)
        self.pivots, self.base = points[chosen], base

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Each point's apex coordinates, from its distances to the pivots; the height comes last."""
        return _apexes(squared_distances(points, self.pivots), self.base)


def _apexes(squares: np.ndarray, base: np.ndarray) -> np.ndarray:
    """Apexes over ``base`` (a row per pivot, zero above the diagonal) for squared distances (points, pivots)."""
    squares = squares.astype(float)
    out = np.zeros((len(squares), len(base)))
    for i in range(1, len(base)):
        known = out[:, : i - 1] @ base[i, : i - 1]
        out[:, i - 1] = ((squares[:, 0] - squares[:, i] + base[i] @ base[i]) / 2 - known) / base[i, i - 1]
    out[:, -1] = np.sqrt(np.maximum(squares[:, 0] - (out[:, :-1] ** 2).sum(axis=1), 0))
    return out


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances of every point to each of a few others."""
    return np.stack([((points - o) ** 2).sum(axis=1) for o in others], axis=1)


def nearest(points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid (the smaller number in a tie) and its exact squared distance."""
    flat = ((apexes[:, :-1] ** 2).sum(axis=1)[:, None] + (centroid_apexes[:, :-1] ** 2).sum(axis=1)
            - 2 * apexes[:, :-1] @ centroid_apexes[:, :-1].T)
    low = flat + (apexes[:, -1:] - centroid_apexes[:, -1]) ** 2
    high = flat + (apexes[:, -1:] + centroid_apexes[:, -1]) ** 2
    slack = _SLACK * (1 + (apexes ** 2).sum(axis=1) + (centroid_apexes ** 2).sum(axis=1).max())
    rows, candidates = np.nonzero(low <= (high.min(axis=1) + slack)[:, None])
    exact = ((points[rows] - centroids[candidates]) ** 2).sum(axis=1)
    order = np.lexsort((candidates, exact, rows))
    first = order[np.concatenate(([True], np.diff(rows[order]) > 0))] if len(order) else order
    return candidates[first], exact[first]


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, point)`` of the usable vectors: ``DIMENSIONS`` finite components x, each as floor(256 x).

    Vectors that are null, of another length, or hold a null, a non-finite or
    an enormous component (beyond ``LARGEST``) are left out.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) <= LARGEST / SCALE, F.lit(False)))
    return vectors.where((F.size("embedding") == DIMENSIONS) & usable).select("vec_id", scaled.alias("point"))


def starting_centroids(points: DataFrame, clusters: int, seed: str = "2") -> np.ndarray:
    """The vectors whose ids hash lowest, in that order; fewer if there are fewer vectors."""
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = points.where("vec_id is not null").orderBy(rank, "point").limit(clusters).select("point").collect()
    return np.array([r["point"] for r in rows], dtype=np.int64).reshape(-1, DIMENSIONS)


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Assign ``vectors (vec_id, embedding)`` to centroids: rows ``vec_id, cluster, distance``, and the final centroids.

    Only the centroids and their sums (at most ``clusters`` rows) reach the
    driver. Repeated rows count each time; other columns are ignored. Without
    usable vectors there are no centroids and no rows.
    """
    points = stored(whole_vectors(vectors), "points")
    centroids = starting_centroids(points, clusters)
    if not len(centroids):
        return points.selectExpr("vec_id", "0 as cluster", "0L as distance"), centroids
    simplex = Simplex(centroids)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(_matrix(batch.column("point"), np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(apexes), pa.list_(pa.float64()))],
                                             names=["vec_id", "point", "apex"])

    points = stored(points.mapInArrow(project, "vec_id long, point array<long>, apex array<double>"), "apexes")
    for _ in range(rounds):
        centroids = _moved(points, centroids, simplex)
    return points.mapInArrow(_assigner(centroids, simplex), "vec_id long, cluster int, distance long"), centroids


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, simplex: Simplex, at: np.ndarray):
    points = _matrix(batch.column("point"), np.int64)
    return points, *nearest(points, _matrix(batch.column("apex"), float), centroids, at)


def _assigner(centroids: np.ndarray, simplex: Simplex):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = simplex.apexes(centroids)
        for batch in batches:
            _, numbers, distances = _assigned(batch, centroids, simplex, at)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(numbers, pa.int32()), pa.array(distances, pa.int64())],
                                             names=["vec_id", "cluster", "distance"])
    return assign


def _moved(points: DataFrame, centroids: np.ndarray, simplex: Simplex) -> np.ndarray:
    """The centroids after one round: exact floors of their vectors' means; those without vectors stay."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = simplex.apexes(centroids)
        for batch in batches:
            vectors, numbers, _ = _assigned(batch, centroids, simplex, at)
            found = np.unique(numbers)
            sums = [vectors[numbers == c].sum(axis=0) for c in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.int32()), pa.array(np.bincount(numbers)[found], pa.int64()), pa.array(sums, pa.list_(pa.int64()))],
                names=["cluster", "members", "sums"])

    parts = points.mapInArrow(add_up, "cluster int, members long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("members").alias("members"), F.array(
        *[F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(DIMENSIONS)]).alias("sums"))
    moved = centroids.copy()
    for row in totals.collect():
        moved[row["cluster"]] = [int(s) // row["members"] for s in row["sums"]]
    return moved


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector's cluster, with the inertia of the cluster and of all, and a digest of its centroid."""
    found, centroids = cluster(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    found = stored(found, "clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = found.agg(F.sum("distance").alias("inertia"))
    about = inertia.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster").crossJoin(total)
    return (found.join(F.broadcast(about), "cluster")  # a row per cluster
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
