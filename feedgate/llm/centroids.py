"""Centroid clustering of vectors in exact integer arithmetic.

Each vector's distances to a few pivots are worked out once and kept as the apex of a simplex
over the pivots.  The distance between two apexes is never more than that of their vectors, and
with one apex mirrored it is never less.  So in every round most centroids are ruled out by a few
coordinates, and only the others are compared component by component.

Only centroids and per-task sums pass through the driver, never vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.storage import map_batches, read_table, stage

SCALE = 1024
PIVOTS = 8
# Components beyond this are cut to it, so that every squared distance of 128 of them fits 64 bits.
LARGEST = 2 ** 27


class Simplex:
    """Apex coordinates of vectors over a base of pivots, from distances alone."""

    def __init__(self, candidates: np.ndarray, most: int = PIVOTS):
        """Take up to ``most`` pivots among the candidates; those within the span of earlier ones add nothing."""
        self.pivots = np.zeros((0, candidates.shape[1]), np.int64)
        self.base = np.zeros((0, 0))
        for candidate in candidates:
            if len(self.pivots) == most:
                break
            apex = self.apexes(candidate[None])[0]
            if len(self.pivots) == 0 or apex[-1] > 1e-3 * (1 + np.abs(apex).max()):
                base = np.zeros((len(self.pivots) + 1, len(self.pivots)))
                base[:-1, :self.base.shape[1]] = self.base
                base[-1] = apex
                self.pivots, self.base = np.vstack([self.pivots, candidate]), base

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """One row per vector; the last coordinate is its height over the pivots, never negative."""
        count = len(self.pivots)
        if not count:
            return np.zeros((len(vectors), 0))
        squares = squared_distances(vectors, self.pivots).astype(np.float64)
        found = np.zeros((len(vectors), count))
        for k in range(1, count):
            # Pivot k has k coordinates; all before the last are settled by the earlier pivots.
            pivot = self.base[k, :k]
            found[:, k - 1] = (squares[:, 0] - squares[:, k] + pivot @ pivot
                               - 2 * found[:, :k - 1] @ pivot[:-1]) / (2 * pivot[-1])
        height = squares[:, 0] - (found[:, :-1] ** 2).sum(axis=1)
        found[:, -1] = np.sqrt(np.maximum(height, 0))
        return found


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances of each vector to each of a few others."""
    return np.stack([_squares(vectors - other) for other in others], axis=1)


def _squares(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray,
            corners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid (the smallest of equals) and its squared distance.

    ``apexes`` and ``corners`` are the simplex coordinates of the vectors and of the centroids.
    """
    flat = ((apexes[:, None, :-1] - corners[None, :, :-1]) ** 2).sum(axis=2)
    lower = flat + (apexes[:, None, -1] - corners[None, :, -1]) ** 2
    upper = flat + (apexes[:, None, -1] + corners[None, :, -1]) ** 2
    # Far more than rounding can add up to; a wider margin only means more exact comparisons.
    margin = 1 + 1e-6 * ((apexes ** 2).sum(axis=1) + (corners ** 2).sum(axis=1).max())
    possible = lower <= (upper.min(axis=1) + margin)[:, None]
    cluster = np.zeros(len(vectors), np.int32)
    distance = np.full(len(vectors), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, number])
        exact = _squares(vectors[rows] - centroid)
        closer = exact < distance[rows]
        cluster[rows[closer]], distance[rows[closer]] = number, exact[closer]
    return cluster, distance


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    """Fixed-length binary values as rows of numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _whole(vector: str, size: int) -> Column:
    """Vectors of ``size`` finite components."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (F.size(vector) == size) & ~F.exists(vector, odd)


def _integers(column: pa.Array, size: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)
    return np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int, size: int = 64, rounds: int = 10, key: str = "vec_id",
                    vector: str = "embedding", seed: str = "3") -> tuple[DataFrame, np.ndarray]:
    """Assign each vector to one of ``clusters`` centroids: key, ``cluster``, ``distance``; and the centroids.

    Components become integers, floor(1024 x), and distances are squared.  Vectors that are null, of
    another length, or hold a null or non-finite component are left out.  The first centroids are the
    vectors with the smallest SHA-256 of seed and key; fewer vectors than ``clusters`` make fewer
    centroids.  Each round moves every centroid to the floor of its vectors' mean; one without vectors
    stays.  Ties go to the smaller number, repeated rows count each, and no rows give no rows.
    """
    slim = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    whole = slim.where(_whole("vector", size))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = whole.select("vector", order.alias("hash")).orderBy("hash", "vector").limit(clusters).toArrow()
    centroids = _integers(first.column("vector").combine_chunks(), size)
    kind = slim.schema["key"].dataType.simpleString()
    if not len(centroids):
        return slim.sparkSession.createDataFrame([], f"`{key}` {kind}, cluster int, distance long"), centroids
    simplex = Simplex(centroids)

    def prepare(batch: pa.RecordBatch) -> dict[str, object]:
        own = _integers(batch.column("vector"), size)
        return {"key": batch.column("key"), "vector": [row.tobytes() for row in own.astype("<i4")],
                "apex": [row.tobytes() for row in simplex.apexes(own)]}

    prepared = stage(map_batches(whole, f"key {kind}, vector binary, apex binary", prepare), "vectors")
    for _ in range(rounds):
        centroids = _moved(prepared, centroids, simplex)
    corners = simplex.apexes(centroids)

    def assign(batch: pa.RecordBatch) -> dict[str, object]:
        cluster, distance = nearest(_matrix(batch.column("vector"), "<i4").astype(np.int64),
                                    _matrix(batch.column("apex"), "f8"), centroids, corners)
        return {"key": batch.column("key"), "cluster": cluster, "distance": distance}

    assigned = map_batches(prepared, f"key {kind}, cluster int, distance long", assign)
    return assigned.withColumnRenamed("key", key), centroids


def _moved(prepared: DataFrame, centroids: np.ndarray, simplex: Simplex) -> np.ndarray:
    """The centroids after one round: each task adds up its vectors by cluster before anything is sent."""
    corners = simplex.apexes(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the vectors.
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            own = _matrix(batch.column("vector"), "<i4").astype(np.int64)
            cluster, _ = nearest(own, _matrix(batch.column("apex"), "f8"), centroids, corners)
            for number in np.unique(cluster):
                members = own[cluster == number]
                sums[number] += [*members.sum(axis=0), len(members)]
        cluster, part = np.nonzero(sums)
        yield pa.RecordBatch.from_pydict({"cluster": cluster, "part": part, "total": sums[cluster, part]})

    totals = (prepared.select("vector", "apex").mapInArrow(add_up, "cluster long, part long, total long")
              .groupBy("cluster", "part").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    found: dict[int, dict[int, int]] = {}
    for cluster, part, total in totals.collect():
        found.setdefault(cluster, {})[part] = int(total)
    moved = centroids.copy()
    for cluster, parts in found.items():
        count = parts.pop(centroids.shape[1])
        moved[cluster] = [parts.get(part, 0) // count for part in range(centroids.shape[1])]
    return moved


def embeddings_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each of the 64-component embeddings, among eight, and how tight the clusters are."""
    assigned, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings"), clusters=8)
    assigned = stage(assigned, "clusters")
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    described = spark.createDataFrame(
        [(number, total, sum(inertia.values()), digests[number]) for number, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", *described.columns[1:])
