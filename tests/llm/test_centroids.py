import hashlib
import math
import random

import numpy as np

from feedgate.llm import centroids


def brute(rows, clusters, rounds):
    """Plain clustering of (id, integer vector) rows."""
    order = sorted(rows, key=lambda row: (hashlib.sha256(f"3:{row[0]}".encode()).hexdigest(), row[1]))
    middle = [list(vector) for _, vector in order[:clusters]]
    for step in range(rounds + 1):
        found = []
        for number, vector in rows:
            distances = [sum((a - b) ** 2 for a, b in zip(vector, other)) for other in middle]
            found.append((number, distances.index(min(distances)), min(distances)))
        if step == rounds:
            return sorted(found), middle
        for k in range(len(middle)):
            members = [vector for (_, vector), (_, own, _) in zip(rows, found) if own == k]
            if members:
                middle[k] = [sum(column) // len(members) for column in zip(*members)]


def test_equals_plain_clustering(spark):
    draw = random.Random(2)
    rows = [(k, [draw.choice([-1, 0, 2]) + draw.gauss(0, .4) for _ in range(6)]) for k in range(300)]
    rows += [(k, [0.5] * 6) for k in range(300, 340)] + [(3, rows[3][1])]  # copies, and a repeated row
    odd = [(900, None), (901, [1.0] * 5), (902, [1.0] * 5 + [None]), (903, [1.0] * 5 + [math.nan]),
           (904, [1.0] * 5 + [-math.inf]), (905, [])]
    table = spark.createDataFrame([(k, v, 1, 2) for k, v in rows + odd],
                                  "vec_id long, embedding array<double>, cluster int, apex int")
    found, middle = centroids.cluster_vectors(table, clusters=7, size=6, rounds=4)
    whole = [(k, [math.floor(1024 * x) for x in v]) for k, v in rows]
    expected, expected_middle = brute(whole, 7, 4)
    assert sorted(map(tuple, found.collect())) == expected
    assert middle.tolist() == expected_middle


def test_few_equal_and_huge_vectors(spark):
    build = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert centroids.cluster_vectors(build([]), 8, size=2)[0].isEmpty()
    same, _ = centroids.cluster_vectors(build([(1, [1.0, 2.0]), (2, [1.0, 2.0])]), 8, size=2)
    assert sorted(map(tuple, same.collect())) == [(1, 0, 0), (2, 0, 0)]
    huge, middle = centroids.cluster_vectors(build([(1, [3e38, 0.0]), (2, [-3e38, 0.0]), (3, [3e38, 1.0])]), 2, size=2)
    assert {r.vec_id: r.distance for r in huge.collect()}.keys() == {1, 2, 3} and np.abs(middle).max() <= centroids.LARGEST


def test_bounds_hold_and_rule_out():
    draw = np.random.default_rng(4)
    groups = draw.integers(-900, 900, (12, 16))
    vectors = groups[draw.integers(0, 12, 2000)] + draw.integers(-60, 60, (2000, 16))
    simplex = centroids.Simplex(groups)
    apexes, corners = simplex.apexes(vectors), simplex.apexes(groups)
    exact = centroids.squared_distances(vectors, groups)
    flat = ((apexes[:, None, :-1] - corners[None, :, :-1]) ** 2).sum(axis=2)
    lower, upper = (flat + (apexes[:, None, -1] + sign * corners[None, :, -1]) ** 2 for sign in (-1, 1))
    assert (lower <= exact + 1).all() and (upper >= exact - 1).all()
    assert (lower <= upper.min(axis=1)[:, None]).mean() < 0.3
    cluster, distance = centroids.nearest(vectors, apexes, groups, corners)
    assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
