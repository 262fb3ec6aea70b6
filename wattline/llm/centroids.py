"""Clusters of whole-number vectors around centroids, with exact arithmetic throughout.

Which of two centroids is nearer depends only on the side of the plane halfway
between them that a vector lies on. The normal and the threshold of that plane are
whole numbers, known for every pair before any vector is read. A vector then plays a
tournament: the centroid that has won so far meets the next one, one sign decides,
and k-1 such tests leave the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.tables import read_table, stored

DIMENSIONS, CLUSTERS, ROUNDS = 64, 8, 10
#: Components are counted in steps of one part in so many.
STEPS = 1024
# Up to this component, squared distances in 64 dimensions fit 64 bits.
_LARGEST = 2**17


class Bisectors:
    """The planes between all pairs of centroids."""

    def __init__(self, centroids: np.ndarray):
        squares = (centroids**2).sum(1)
        self.centroids = centroids
        self.normals = 2 * (centroids[None] - centroids[:, None])
        self.thresholds = squares[None] - squares[:, None]

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Number of the nearest centroid of each point; the smaller number if two are equally near."""
        best = np.zeros(len(points), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", points, self.normals[best, rival]) - self.thresholds[best, rival]
            best[side > 0] = rival
        return best


def _points(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("point").flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)


def whole_vectors(vectors: DataFrame, key: str, vector: str, dimensions: int) -> DataFrame:
    """``key`` and ``point``, the vector in whole steps, of the rows that can be clustered."""
    usable = (F.size(vector) == dimensions) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) <= _LARGEST))
    steps = F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS).cast("int"))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(F.col(key).alias("key"), steps.alias("point"))


def _means(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after each took the floor of the mean of its points; those without points stay."""
    planes, dimensions = Bisectors(centroids), centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place of each sum counts the points.
        sums = np.zeros((len(centroids), dimensions + 1), np.int64)
        for batch in batches:
            rows = _points(batch, dimensions)
            near = planes.nearest(rows)
            for cluster in np.unique(near):
                mine = rows[near == cluster]
                sums[cluster] += [*mine.sum(0), len(mine)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(sums.tolist(), pa.list_(pa.int64()))], ["cluster", "sums"])

    parts = points.select("point").mapInArrow(add_up, "cluster int, sums array<long>")
    # One row for each cluster and dimension reaches the driver, whatever the number of tasks.
    totals = parts.select("cluster", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    found = {(r.cluster, r.place): int(r.total) for r in totals.collect()}
    moved = centroids.copy()
    for cluster in range(len(centroids)):
        if count := found.get((cluster, dimensions)):
            moved[cluster] = [found[cluster, place] // count for place in range(dimensions)]
    return moved


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", seed: int = 3, k: int = CLUSTERS,
                    rounds: int = ROUNDS, dimensions: int = DIMENSIONS) -> DataFrame:
    """``key``, ``cluster``, ``distance``, ``centroid``, ``cluster_inertia`` and ``inertia`` of every vector that can be clustered.

    Left out are vectors that are null, have another number of components, or hold
    one that is null, not finite or beyond 131,072 in size. The first centroids are
    the ``k`` vectors whose keys have the smallest hashes (of rows with one key, the
    smaller vectors); with fewer vectors there are fewer clusters. Repeated rows each
    count. ``distance`` is the squared distance in whole steps, the inertias its sums
    over the cluster and over all. Other columns aren't read.
    """
    points = stored(whole_vectors(vectors, key, vector, dimensions), "whole_vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = points.orderBy(order, "point").limit(k).select("point").collect()
    centroids = np.array([r.point for r in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if first else 0):
        moved = _means(points, centroids)
        if (moved == centroids).all():
            break  # the remaining rounds would change nothing
        centroids = moved
    planes = Bisectors(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _points(batch, dimensions)
            near = planes.nearest(rows)
            distance = ((rows - centroids[near]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(near.astype(np.int32)), pa.array(distance)], ["key", "cluster", "distance"])

    assigned = points.mapInArrow(assign, f"key {points.schema['key'].dataType.simpleString()}, cluster int, distance long")
    inertia = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    rows = [(i, centroids[i].tolist(), total, sum(inertia.values())) for i, total in inertia.items()]
    named = vectors.sparkSession.createDataFrame(rows, "cluster int, centroid array<long>, cluster_inertia long, inertia long")
    # One row per cluster, so its size is known.
    return assigned.join(F.broadcast(named), "cluster").select(F.col("key").alias(key), "cluster", "distance", "centroid", "cluster_inertia", "inertia")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with a digest of its centroid."""
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
