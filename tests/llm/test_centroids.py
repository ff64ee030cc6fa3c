import hashlib

import numpy as np
import pytest

from slotwise.llm import centroids


def by_hand(rows, k, rounds, size, scale=256, seed=2):
    """Every distance to every centroid, in Python's integers."""
    points = [(i, [int(np.floor(float(x) * scale)) for x in v]) for i, v in rows
              if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    order = sorted((hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest(), p) for i, p in points)
    middle = [p for _, p in order[:k]]

    def nearest(p):
        return min((sum((x - y) ** 2 for x, y in zip(p, c, strict=True)), j) for j, c in enumerate(middle))

    for _ in range(rounds):
        groups = {}
        for _, p in points:
            groups.setdefault(nearest(p)[1], []).append(p)
        for j, own in groups.items():
            middle[j] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    placed = [(i, *nearest(p)[::-1]) for i, p in points]
    inertia = {j: sum(d for _, c, d in placed if c == j) for _, j, _ in placed}
    return sorted(((i, j, d, inertia[j], sum(inertia.values()), middle[j]) for i, j, d in placed), key=repr)


def found(frame):
    return sorted(((r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid) for r in frame.collect()), key=repr)


@pytest.mark.parametrize(("k", "size", "rounds"), [(7, 20, 5), (40, 64, 2), (3, 4, 0)])
def test_clusters_equal_exhaustive_search(spark, k, size, rounds):
    random = np.random.default_rng(k)
    middle = random.normal(size=(6, size))
    rows = [(i, (middle[i % 6] + random.normal(size=size) / 4).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[3][1]) for i in range(50)]  # equal vectors
    rows += [(5, rows[5][1]), (None, rows[6][1]), (None, None), (2000, []), (2001, [1.0] * (size - 1)),
             (2002, [float("nan")] * size), (2003, [None] + [0.5] * (size - 1)), (2004, [float("-inf")] * size), (2005, [0.0] * size)]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<float>, point string, cluster int")
    single = [(i, None if v is None else [x if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    assert found(centroids.cluster_vectors(table.repartition(5), k, rounds, size)) == by_hand(single, k, rounds, size)


def test_ties_go_to_the_smaller_number(spark):
    rows = [(i, [float(i % 3 - 1), 0.0]) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert found(centroids.cluster_vectors(table, 12, 3, 2)) == by_hand(rows, 12, 3, 2)


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 2.0])], [(1, None)]])
def test_few_vectors(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert found(centroids.cluster_vectors(table, 4, 2, 2)) == by_hand(rows, 4, 2, 2)


def test_bound_rules_out_most_centroids_but_never_the_nearest():
    random = np.random.default_rng(1)
    points = random.integers(-10**6, 10**6, size=(500, 32))
    middle = points[:30] + random.integers(-3, 4, size=(30, 32))
    turn = np.linalg.qr(random.normal(size=(32, 32)))[0][:, :8]
    leading = points @ turn
    rest = np.sqrt((points.astype(float) ** 2).sum(axis=1) - (leading ** 2).sum(axis=1))
    best, distance = centroids.nearest_centroids(points, leading.astype(np.float32), rest.astype(np.float32), middle, turn)
    every = ((points[:, None] - middle) ** 2).sum(axis=2)
    assert np.array_equal(best, every.argmin(axis=1)) and np.array_equal(distance, every.min(axis=1))
