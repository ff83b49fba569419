"""Triangles of a probabilistic graph.

Every edge points from the end with fewer neighbours to the one with more.  No
vertex of a graph with m edges then has more than sqrt(2 m) outgoing edges, not
even a hub, which bounds the pairs of outgoing edges to be checked for a third
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.common import check_probability, join_spread
from linetally.operators.graph import DEFAULT_THRESHOLD, probable_edges
from linetally.session import ensure_dataframe_checkpoint_dir


def expected_triangles(edges: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``vertex, triangles, expected`` for each vertex of at least one triangle.

    Edges (src, dst, prob) count from ``threshold`` up to a probability of 1.
    Direction does not matter, self-loops are ignored, and of repeated edges the
    most probable one counts.  ``expected`` sums the products of the three
    probabilities of each triangle.
    """
    ensure_dataframe_checkpoint_dir(edges.sparkSession)
    kept = probable_edges(edges, check_probability(threshold)).where("prob <= 1 and src != dst")
    once = kept.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(
        F.max("prob").alias("p")).checkpoint()
    degrees = once.select(F.explode(F.array("a", "b")).alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("degree"))
    sized = join_spread(once, degrees.toDF("a", "degree_a"), ["a"], "b")
    sized = join_spread(sized, degrees.toDF("b", "degree_b"), ["b"], "a")
    ends = F.array_sort(F.array(F.struct(F.col("degree_a").alias("degree"), F.col("a").alias("v")),
                                F.struct(F.col("degree_b").alias("degree"), F.col("b").alias("v"))))
    directed = sized.select(ends.alias("ends"), "p").select(
        F.col("ends")[0]["v"].alias("x"), F.col("ends")[1]["v"].alias("y"), "p").checkpoint()

    # two outgoing edges of x, and the edge between their other ends in either direction
    one, two = directed.toDF("x", "y", "p_y"), directed.toDF("x", "z", "p_z")
    open_pairs = one.join(two, "x").where("y < z")
    third = directed.select(F.least("x", "y").alias("y"), F.greatest("x", "y").alias("z"), "p")
    found = open_pairs.join(third, ["y", "z"]).select(
        F.explode(F.array("x", "y", "z")).alias("vertex"), (F.col("p_y") * F.col("p_z") * F.col("p")).alias("chance"))
    return found.groupBy("vertex").agg(F.count(F.lit(1)).alias("triangles"), F.sum("chance").alias("expected"))
