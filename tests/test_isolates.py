"""Clusters of isolates against all ways to group a few samples."""

import itertools
import math
import random
from collections import Counter, defaultdict

from linetally.operators.isolates import isolate_clusters

SCHEMA = "sample string, line string"


def profile(lines):
    counts = Counter(line[i:i + 4] for line in lines for i in range(len(line) - 3))
    return [counts["".join(kmer)] / sum(counts.values()) for kmer in itertools.product("ACGT", repeat=4)]


def spread(points):
    mean = [sum(x) / len(points) for x in zip(*points)]
    return sum(math.dist(p, mean) ** 2 for p in points), mean


def test_grouping_is_settled_and_near_the_best(spark):
    rng = random.Random(3)
    weights = {"a": (9, 1, 1, 1), "b": (1, 9, 1, 1), "c": (3, 1, 9, 2)}
    lines = {f"{kind}{i}": ["".join(rng.choices("ACGT", weights[kind], k=70)) for _ in range(5)] for kind in weights for i in range(3)}
    rows = [(s, line) for s, own in lines.items() for line in own] + [("none", "NNNNNNN"), ("none", ">ACGTACGT"), ("a0", "")]
    found = isolate_clusters(spark.createDataFrame(rows, SCHEMA), clusters=3).collect()
    points = {s: profile(own) for s, own in lines.items()}
    groups = defaultdict(list)
    for row in found:
        groups[row.cluster].append(row["sample"])
    assert sorted(s for own in groups.values() for s in own) == sorted(points) and len(groups) == 3
    results = {c: spread([points[s] for s in own]) for c, own in groups.items()}
    for row in found:
        distances = {c: math.dist(points[row["sample"]], mean) for c, (_, mean) in results.items()}
        assert math.isclose(row.distance, distances[row.cluster], abs_tol=1e-9)
        assert row.distance <= min(distances.values()) + 1e-6
    best = min(sum(spread([p for p, c in zip(points.values(), choice) if c == k])[0] for k in range(3))
               for choice in itertools.product(range(3), repeat=len(points)) if set(choice) == {0, 1, 2})
    assert sum(cost for cost, _ in results.values()) <= 1.5 * best + 1e-12


def test_fewer_profiles_than_clusters(spark):
    rows = [("x", "ACGTACGT"), ("y", "acgtacgt"), ("z", "TTTTT")]
    found = {r["sample"]: (r.cluster, r.distance) for r in isolate_clusters(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found["x"] == found["y"] != found["z"] and {d for _, d in found.values()} == {0.0}
    assert isolate_clusters(spark.createDataFrame([], SCHEMA)).count() == 0
