import hashlib
import math
import random

import numpy as np

from orderlake.llm.centroids import Tournament, cluster_vectors


def plain_clusters(rows, clusters, rounds, seed, dimensions=64):
    """Distances from every vector to every centroid, with Python's own integers."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in start[:clusters]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, members in groups.items():
            centroids[k] = [sum(column) // len(members) for column in zip(*members)]
    found = [(i, *reversed(nearest(v))) for i, v in kept]
    sums = {}
    for _, k, distance in found:
        sums[k] = sums.get(k, 0) + distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, k, d, sums[k], sum(sums.values()), digests[k]) for i, k, d in found)


def vector_rows(spark, rows):
    return spark.createDataFrame([(i, v, 1, 2.5) for i, v in rows],
                                 "vec_id long, embedding array<double>, cluster int, distance double")


def test_same_as_all_distances(spark):
    rng = random.Random(4)
    centres = [[rng.uniform(-2, 2) for _ in range(64)] for _ in range(5)]
    rows = [(k, [x + rng.gauss(0, .4) for x in rng.choice(centres)]) for k in range(150)]
    rows += [(200 + k, rows[0][1]) for k in range(20)] + [(3, rows[3][1])]
    rows += [(300, None), (301, []), (302, [1.0] * 63), (303, [1.0] * 63 + [None]), (304, [math.nan] * 64),
             (305, [math.inf] + [0.0] * 63), (306, [0.0] * 64), (307, [-0.001] * 64)]
    found = cluster_vectors(vector_rows(spark, rows).repartition(5), 12, 3, "2")
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows, 12, 3, "2")


def test_ties_go_to_the_smaller_number():
    centroids = np.array([[0, 4], [4, 0], [0, 4], [4, 4]])
    best, distance = Tournament(centroids).nearest(np.array([[0, 0], [0, 4], [4, 2], [2, 4], [9, 9]]))
    assert best.tolist() == [0, 0, 1, 0, 3]
    assert distance.tolist() == [16, 0, 4, 4, 50]


def test_fewer_vectors_than_centroids_and_none(spark):
    rows = [(1, [0.5] * 64), (2, [1.5] * 64), (None, [3.5] * 64)]
    found = {r.vec_id: r.distance for r in cluster_vectors(vector_rows(spark, rows), 40, 2, "2").collect()}
    assert found == {1: 0, 2: 0, None: 0}
    assert cluster_vectors(vector_rows(spark, []), 40, 2, "2").count() == 0


def test_huge_components_are_left_out(spark):
    rows = [(1, [0.5] * 64), (2, [1e30] + [0.0] * 63), (3, [-2.0 ** 19] * 64), (4, [2.0 ** 19 - 1] * 64)]
    assert {r.vec_id for r in cluster_vectors(vector_rows(spark, rows), 4, 2, "2").collect()} == {1, 4}
