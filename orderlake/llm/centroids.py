"""K-means over whole-number vectors, with exact results on any number of machines.

Components are scaled and rounded down to integers, so sums, centroids and distances do not
depend on the order in which partitions are added.  The nearest centroid is found by a
tournament: the plane halfway between two centroids has an integer normal and threshold,
both computed beforehand, and the sign of one linear test tells which of the two lies
farther away.  With ``k`` centroids, ``k - 1`` tests leave the winner; on the plane itself
the smaller number wins.  Only the winner's distance is computed.

A round moves one row of sums per partition and centroid; the vectors stay where they are.

Vectors that are null, have another length, or hold a null, a non-finite component or one of
``LARGEST`` and more (whose squared distances exceed 64 bits) are left out.  Repeated rows
count as often as they occur and rank as starting centroids one by one.  With fewer vectors
than centroids every vector starts one; an empty table gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.corpus import prepare_session, read_corpus

DIMENSIONS = 64
SCALE = 256
LARGEST = 2.0 ** 19
#: Vectors tested at once; their components stay in the processor's cache.
BLOCK = 4096


class Tournament:
    """The planes between all pairs of centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        lengths = (centroids * centroids).sum(axis=1)
        self.thresholds = lengths[None, :] - lengths[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the centroid nearest to each vector."""
        best = np.zeros(len(vectors), np.int64)
        distance = np.zeros(len(vectors), np.int64)
        for low in range(0, len(vectors), BLOCK):
            own, winner = vectors[low:low + BLOCK], best[low:low + BLOCK]
            for rival in range(1, len(self.centroids)):
                side = np.einsum("ij,ij->i", own, self.normals[winner, rival]) - self.thresholds[winner, rival]
                winner[side > 0] = rival
            apart = own - self.centroids[winner]
            distance[low:low + BLOCK] = np.einsum("ij,ij->i", apart, apart)
        return best, distance


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, dimensions: int, scale: int) -> DataFrame:
    """(vec_id, components) of the usable vectors, each component x as the integer floor(scale * x)."""
    values = F.col(vector_column).cast("array<double>")
    # A comparison with NaN is true for "greater", so NaN leaves with the large components.
    unusable = F.exists(values, lambda x: x.isNull() | (F.abs(x) >= LARGEST))
    return vectors.filter((F.size(values) == dimensions) & ~unusable).select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.transform(values, lambda x: F.floor(x * scale).cast("int")).alias("components"))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dimensions)


def _cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, np.ndarray]]:
    """Per centroid with vectors, their number and componentwise sum."""
    dimensions = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = Tournament(centroids)
        sums = np.zeros((len(centroids), dimensions + 1), np.int64)
        for batch in batches:
            own = _matrix(batch.column(0), dimensions)
            cluster, _ = planes.nearest(own)
            order = np.argsort(cluster, kind="stable")
            present, starts = np.unique(cluster[order], return_index=True)
            if len(present):
                counted = np.hstack([own[order], np.ones((len(own), 1), np.int64)])
                sums[present] += np.add.reduceat(counted, starts, axis=0)
        used = np.flatnonzero(sums[:, -1])
        yield pa.record_batch([pa.array(used, pa.int32()), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                              names=["cluster", "sums"])

    parts = vectors.select("components").mapInArrow(run, "cluster int, sums array<long>")
    totals = (parts.select("cluster", F.posexplode("sums").alias("place", "part"))
              .groupBy("cluster", "place").agg(F.sum("part").alias("total")))
    found: dict[int, np.ndarray] = {}
    for cluster, place, total in totals.collect():      # centroids times components, whatever the input
        found.setdefault(cluster, np.zeros(dimensions + 1, np.int64))[place] = total
    return {cluster: (int(row[-1]), row[:-1]) for cluster, row in found.items()}


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, seed: str, id_column: str = "vec_id",
                    vector_column: str = "embedding", dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """Every usable vector with its cluster, squared distance, the sums of distances and a hash of its centroid.

    The vectors with the smallest SHA-256 of ``<seed>:<id>`` start as centroids, in that order;
    vectors without an id come last.  Each round assigns all vectors and moves every centroid that
    has any to their mean, rounded down; then they are assigned once more.
    """
    prepare_session(vectors.sparkSession)
    kept = whole_vectors(vectors, id_column, vector_column, dimensions, scale).checkpoint()
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(rank.asc_nulls_last(), "components").limit(clusters).select("components").collect()
    centroids = np.array([row[0] for row in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if len(first) else 0):
        for cluster, (count, total) in _cluster_sums(kept, centroids).items():
            centroids[cluster] = total // count

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = Tournament(centroids)
        for batch in batches:
            cluster, distance = planes.nearest(_matrix(batch.column(1), dimensions))
            yield pa.record_batch([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)],
                                  names=["vec_id", "cluster", "distance"])

    assigned = kept.mapInArrow(assign, "vec_id long, cluster int, distance long").checkpoint()
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())     # one row per centroid
    facts = [(cluster, own, sum(inertia.values()),
              hashlib.sha256(",".join(map(str, centroids[cluster].tolist())).encode()).hexdigest())
             for cluster, own in inertia.items()]
    about = vectors.sparkSession.createDataFrame(
        facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's ``embeddings`` in 40 clusters after five rounds."""
    return cluster_vectors(read_corpus(spark, folder, "embeddings"), clusters=40, rounds=5, seed="2")
