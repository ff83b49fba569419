"""Reliable paths and core numbers against plain single-machine versions."""

import math
import random
from collections import defaultdict

from linetally.operators.cores import vertex_core_numbers
from linetally.operators.paths import most_probable_paths

EDGES = "src int, dst int, prob double"


def random_edges(rng, vertices, n):
    rows = [(rng.randrange(vertices), rng.randrange(vertices), rng.choice([0.3, 0.5, 0.6, 0.75, 0.9, 1.0])) for _ in range(n)]
    # a hub, a repeated and a reversed edge, self-loops, and probabilities that never count
    rows += [(0, v, 0.8) for v in range(1, vertices, 2)] + [rows[0], rows[1][1::-1] + rows[1][2:]]
    return rows + [(500, 500, 0.9), (2, 2, 1.0), (600, 601, float("nan")), (0, 700, 0.49)]


def kept(rows):
    return [(a, b, p) for a, b, p in rows if p >= 0.5]


def test_paths_are_the_shortest_ones(spark):
    rng = random.Random(1)
    rows = random_edges(rng, 60, 70) + [(1000 + i, 1001 + i, 0.9) for i in range(8)] + [(3, 1000, 0.5), (0, 4, 1.5)]
    best = {3: 1.0}
    for _ in range(200):
        for a, b, p in kept(rows):
            for one, other in ((a, b), (b, a)):
                if p <= 1 and one in best and best[one] * p > best.get(other, 0):
                    best[other] = best[one] * p
    found = {r.vertex: r.probability for r in most_probable_paths(spark.createDataFrame(rows, EDGES), source=3).collect()}
    assert found.keys() == best.keys()
    assert all(math.isclose(found[v], best[v]) for v in best)


def test_no_paths_without_an_edge_at_the_source(spark):
    edges = spark.createDataFrame([(1, 2, 0.4), (1, 1, 0.9), (2, 3, 0.9)], EDGES)
    assert most_probable_paths(edges).count() == 0
    assert most_probable_paths(edges.limit(0)).count() == 0


def test_cores_are_those_of_peeling(spark):
    rows = random_edges(random.Random(2), 40, 160) + [(a, b, 0.9) for a in range(800, 806) for b in range(800, a)]
    neighbours = defaultdict(set)
    for a, b, _ in kept(rows):
        neighbours[a] |= {b} - {a}
        neighbours[b] |= {a} - {b}
    core, left, k = {}, {v: set(n) for v, n in neighbours.items()}, 0
    while left:
        vertex = min(left, key=lambda v: len(left[v]))
        k = max(k, len(left[vertex]))
        core[vertex] = k
        for other in left.pop(vertex):
            left[other].discard(vertex)
    found = vertex_core_numbers(spark.createDataFrame(rows, EDGES))
    assert found.dtypes == [("vertex", "int"), ("core", "int")]
    assert {r.vertex: r.core for r in found.collect()} == core
    assert core[500] == 0 and core[800] == 5


def test_cores_store_a_row_for_each_vertex_not_for_each_link(spark, monkeypatch):
    frame, stored = type(spark.range(0)), []
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *a: stored.append(checkpoint(self, *a)) or stored[-1])
    rows = [(a, b, 1.0) for a in range(12) for b in range(a)] + [(0, 20, 1.0), (30, 30, 1.0)]
    found = {r.vertex: r.core for r in vertex_core_numbers(spark.createDataFrame(rows, EDGES)).collect()}
    assert found == {**dict.fromkeys(range(12), 11), 20: 1, 30: 0}
    assert stored and all(rows.count() <= len(found) for rows in stored)
