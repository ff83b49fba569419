"""Graph operators: hand-made edge lists, SQL comparison, laws, components."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from linetally.operators import graph as g
from linetally.operators.components import connected_components
from linetally.plans import graph
from tests.compare import assert_rows

# made-up edge-list lines for the tests: a threshold edge, a self-loop, an extra field, a repeat
EDGES = ["1 2 0.75", "1 3 0.5", "2 3 0.25", "3 3 1.0", "4 10 0.5 extra", "1 2 0.75", "5 6 0.125"]


def frame(spark, lines):
    return spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_id long, line string")


@pytest.fixture
def edges(spark):
    return g.load_edges(frame(spark, EDGES))


def test_degrees(edges):
    assert_rows(g.expected_degrees(edges), [(1, 2.0), (2, 1.5), (3, 2.5), (4, 0.5), (10, 0.5)])


def test_stats(edges):
    assert_rows(g.degree_stats(g.expected_degrees(edges)), [(7.0, 5, 1.4, 1.4, 3, 3)])


def test_above_mean(edges):
    assert_rows(g.above_mean_degree(g.expected_degrees(edges)), [(1, 2.0), (2, 1.5), (3, 2.5)])


def test_as_shipped(spark, edges):
    got = g.above_mean_as_shipped(edges, g.expected_degrees(edges))
    want = [(1, 2.0), (1, 2.0), (1, 3.0), (2, 3.0), (3, 3.0), (4, 10.0), (5, 6.0)]
    assert_rows(got, want)
    more = g.load_edges(frame(spark, EDGES + ["9 1 0.25"]))
    assert_rows(g.above_mean_as_shipped(more, g.expected_degrees(more)), want)


def test_truncated_mean_differs(spark):
    e = g.load_edges(frame(spark, ["1 2 0.5004"]))
    d = g.expected_degrees(e)
    assert g.above_mean_degree(d).count() == 0
    assert g.above_mean_degree(d, truncate=True).count() == 2


def test_nothing_kept(spark):
    e = g.load_edges(frame(spark, ["1 2 0.25"]))
    d = g.expected_degrees(e)
    assert d.count() == 0 and g.above_mean_degree(d).count() == 0
    assert_rows(g.degree_stats(d), [(0.0, 0, None, None, 0, 0)])


def test_rejects_and_reasons(spark):
    # made-up malformed lines
    lines = ["x 2 0.1", "1 2", "", " 1 2 0.5", "1,2,0.5", "1 99999999999 0.5", "1 2 high", "1\t2  5e-1 \r",
             "# source target probability", "1 2 NaN", "-3 +4 1"]
    got = g.split_edge_lines(frame(spark, lines)).select("line_id", "reason", "src", "dst", "prob")
    rows = {r.line_id: r for r in got.collect()}
    assert [rows[i].reason for i in range(len(lines))] == [
        "bad_src", "too_few_fields", "too_few_fields", "bad_src", "too_few_fields", "bad_dst", "bad_prob",
        None, "bad_src", None, None]
    assert (rows[7].src, rows[7].dst, rows[7].prob) == (1, 2, 0.5)
    assert (rows[10].src, rows[10].dst) == (-3, 4)


def test_nan_never_passes(spark):
    e = g.load_edges(frame(spark, ["1 2 NaN", "3 4 Infinity"]))
    assert_rows(g.expected_degrees(e), [(3, float("inf")), (4, float("inf"))])


@pytest.mark.parametrize("bad", [-0.1, 1.5, float("nan"), "0.5", None])
def test_threshold_checked(edges, bad):
    with pytest.raises(ValueError):
        g.expected_degrees(edges, bad)


def test_sweep_laws(spark, sf001):
    rows = sorted(graph.degree_threshold_sweep(spark, sf001).collect(), key=lambda r: r.threshold)
    assert len(rows) == 9
    for lo, hi in zip(rows, rows[1:]):
        assert hi.edges <= lo.edges and hi.vertices <= lo.vertices
    for r in rows:
        kept = graph.probable_edges(spark, sf001, r.threshold)
        assert kept.count() == r.edges
        assert abs(2 * kept.agg(F.sum("prob")).first()[0] - r.total_degree) < 1e-6
        assert graph._degrees(spark, sf001, r.threshold).count() == r.vertices


def test_neighbors(spark):
    e = g.load_edges(frame(spark, ["1 2 0.6", "2 1 0.7", "1 1 0.5", "1 3 0.2"]))
    assert_rows(g.distinct_neighbor_counts(e), [(1, 2, 3, 2.3), (2, 1, 2, 1.3)])


def test_top_and_histogram(spark, edges):
    d = g.expected_degrees(edges)
    assert_rows(g.top_degree_vertices(d, 2), [(1, 3, 2.5), (2, 1, 2.0)])
    assert_rows(g.degree_histogram(d), [(0, 2), (1, 1), (2, 2)])


def _brute_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {v: find(v) for v in list(parent)}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return [(v, c, sizes[c]) for v, c in comp.items()]


def test_components_random_graph(spark):
    rng = random.Random(7)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(260)] + [(1000, 1000), (2000, 2001)]
    # a long path, the slowest case for label propagation
    pairs += [(5000 + i, 5001 + i) for i in range(200)]
    df = spark.createDataFrame(pairs, "src int, dst int")
    assert_rows(connected_components(df), _brute_components(pairs))


def test_components_on_table(spark, sf001):
    kept = graph.probable_edges(spark, sf001).select("src", "dst").collect()
    assert_rows(graph.probable_components(spark, sf001), _brute_components([(r.src, r.dst) for r in kept]))


def test_job_files_and_second_phase(spark, sf0001, scratch):
    out, above, q, stats = (f"{scratch}/{x}" for x in ("task1", "task2", "quarantine", "stats"))
    degrees = graph.graph_expected_degree_job(spark, sf0001, output=out, quarantine=q, stats_output=stats)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert [int(x.split("\t")[0]) for x in lines] == sorted(int(x.split("\t")[0]) for x in lines)
    assert degrees.count() == len(lines)
    result = graph.graph_above_mean_job(spark, sf0001, degrees_output=out, output=above)
    assert result.count() == spark.read.text(above).count()
    assert spark.read.parquet(stats).first().n_vertices == len(lines)


def test_quantiles(spark, sf001):
    import math
    degrees = sorted(r.degree for r in graph._degrees(spark, sf001).collect())
    row = graph.approx_degree_quantiles(spark, sf001).first()
    n = len(degrees)
    assert row.n_vertices == n
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        ranks = [i + 1 for i, d in enumerate(degrees) if d == v]
        assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, 0.01 * n)


def test_odd_tables(spark, odd_dir):
    assert graph.edge_line_rejects(spark, odd_dir).count() >= 0
    assert graph.edge_file_summary(spark, odd_dir).where(F.col("lines") < F.col("malformed")).count() == 0


def test_histogram_matches_brute_force(spark, sf001):
    import math
    from collections import Counter
    degrees = [r.degree for r in graph._degrees(spark, sf001).collect()]
    want = Counter(math.floor(d) for d in degrees)
    got = {r.bucket: r.vertices for r in graph.degree_histogram(spark, sf001).collect()}
    assert got == dict(want) and sum(got.values()) == len(degrees)


def test_components_hub_loops_and_repeats(spark):
    pairs = ([(1, v) for v in range(2, 400)]          # a hub with many spokes
             + [(500, 500), (600, 600)]               # vertices with only a self-loop
             + [(7000, 7001), (7001, 7000), (7000, 7001)]  # repeated and reversed edge
             + [(9000 - i, 9001 - i) for i in range(50)])  # a path walked from the top down
    df = spark.createDataFrame(pairs, "src int, dst int")
    assert_rows(connected_components(df), _brute_components(pairs))


def test_components_empty_and_loops_only(spark):
    empty = spark.createDataFrame([], "src int, dst int")
    assert connected_components(empty).count() == 0
    loops = spark.createDataFrame([(3, 3), (4, 4), (3, 3)], "src int, dst int")
    assert_rows(connected_components(loops), [(3, 3, 1), (4, 4, 1)])


def test_probability_before_an_unusual_line_end_is_malformed(spark):
    lines = spark.createDataFrame([(1, "1 2 0.5\u0085"), (2, "1 2 0.5\u2028"), (3, "3 4 0.5")], "line_id bigint, line string")
    assert [r.src for r in g.load_edges(lines).collect()] == [3]
