"""Connected components of an undirected graph, labelled by the smallest vertex.

The edges are rewritten in rounds of the Large-Star and Small-Star
operations (Kiveris et al., "Connected Components in MapReduce and Beyond",
SoCC 2014).  Both keep the components intact and move every vertex closer
to the smallest vertex of its component; alternating them converges in
O(log^2 n) rounds.  The edge set has then become a forest of stars, each
centred on the smallest vertex of its component.

Every round is a few distributed aggregations and joins over the current
edge set, which is checkpointed to the shared checkpoint folder so the
lineage stays short and a lost executor costs at most one round.  Minimums
per vertex are partial aggregates, so a hub vertex with millions of edges
is combined map-side; the joins deal the edges of a hub over several tasks.  The driver only loops over rounds and reads one count each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.common import join_spread
from linetally.session import ensure_dataframe_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    # both directions of every edge: (x, y)
    both = edges.select(F.col("a").alias("x"), F.col("b").alias("y")).unionByName(
        edges.select(F.col("b").alias("x"), F.col("a").alias("y")))
    # m(x): smallest of x and its neighbours
    low = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
    # every larger neighbour y of x is re-attached to m(x)
    moved = join_spread(both.where(F.col("y") > F.col("x")), low, ["x"], "y")
    return moved.select(F.col("y").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # edges are (a, b) with a > b: b is a smaller neighbour of a
    low = edges.groupBy("a").agg(F.min("b").alias("m"))
    rows = join_spread(edges, low, ["a"], "b").select(F.inline(F.array(
        F.struct(F.col("a").alias("a"), F.col("m").alias("b")),
        F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
    )))
    return rows.where(F.col("a") != F.col("b")).distinct()


def _not_a_star_forest(edges: DataFrame) -> int:
    # a leaf (a) with two centres, or a vertex that is both leaf and centre
    roles = edges.select(F.col("a").alias("v"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")).unionByName(
        edges.select(F.col("b").alias("v"), F.lit(0).alias("leaf"), F.lit(1).alias("centre")))
    per_vertex = roles.groupBy("v").agg(F.sum("leaf").alias("leaf"), F.max("centre").alias("centre"))
    bad = per_vertex.where((F.col("leaf") > 1) | ((F.col("leaf") >= 1) & (F.col("centre") == 1)))
    return bad.limit(1).count()


def component_labels(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 100) -> DataFrame:
    """``vertex, component`` for every endpoint of ``edges``.

    ``component`` is the smallest vertex id of the component.  Raises if the
    rounds do not converge within ``max_rounds`` rather than return a partial
    labelling.
    """
    spark = edges.sparkSession
    ensure_dataframe_checkpoint_dir(spark)
    # the input is read once: its (src, dst) pairs feed both the vertex list
    # and the first edge set, and are far smaller than what produced them
    pairs = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).checkpoint()
    u, v = F.col("u"), F.col("v")
    vertices = pairs.select(F.explode(F.array(u, v)).alias("vertex")).distinct()
    current = (pairs.where(u != v)
               .select(F.greatest(u, v).alias("a"), F.least(u, v).alias("b"))
               .distinct().checkpoint())
    for _ in range(max_rounds):
        # a round leaves a forest of stars unchanged, so checking after it suffices
        current = _small_star(_large_star(current)).checkpoint()
        if _not_a_star_forest(current) == 0:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    return vertices.join(current.withColumnRenamed("a", "vertex"), "vertex", "left").select(
        "vertex", F.coalesce(F.col("b"), F.col("vertex")).alias("component"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 100) -> DataFrame:
    """``component_labels`` with the number of vertices of each component as ``size``."""
    labelled = component_labels(edges, src, dst, max_rounds)
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return join_spread(labelled, sizes, ["component"], "vertex").select("vertex", "component", "size")
