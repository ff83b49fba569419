"""Core numbers: how deep in a dense part of the graph each vertex lies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.graph import DEFAULT_THRESHOLD, probable_edges
from linetally.session import ensure_dataframe_checkpoint_dir

_ROUNDS_AT_ONCE = 3


def vertex_core_numbers(edges: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``vertex, core`` of each vertex with an edge (src, dst, prob) of at least ``threshold``.

    The core number is the greatest k for which the vertex belongs to a set of
    vertices that each have k neighbours in the set.  Repeated and reversed
    edges add no neighbour.  A vertex with self-loops only has 0.

    Every vertex starts with its number of neighbours.  In each round it takes
    the greatest h for which h neighbours have at least h (Lü et al., "The
    H-index of a network node and its relation to degree and coreness", 2016).
    Where nothing changes any more, these are the core numbers.
    """
    ensure_dataframe_checkpoint_dir(edges.sparkSession)
    kept = probable_edges(edges, threshold)
    ends = kept.select(F.inline(F.array(F.struct(F.col("src").alias("vertex"), F.col("dst").alias("neighbour")),
                                        F.struct(F.col("dst").alias("vertex"), F.col("src").alias("neighbour")))))
    # a row holds all neighbours of a vertex, so that a round moves little more than their ids and values
    near = ends.groupBy("vertex").agg(
        F.collect_set(F.when(F.col("vertex") != F.col("neighbour"), F.col("neighbour"))).alias("neighbours")).checkpoint()
    linked = near.where(F.size("neighbours") > 0)
    cores = linked.select("vertex", F.size("neighbours").alias("core"))
    while True:
        # rounds of one job share one shuffle of all neighbours
        for _ in range(_ROUNDS_AT_ONCE):
            # each vertex tells its value to its neighbours and, marked by the sign, to itself
            told = linked.join(cores, "vertex").select(
                "vertex", "core", F.explode(F.concat("neighbours", F.array("vertex"))).alias("to")).select(
                F.col("to").alias("vertex"), F.when(F.col("to") == F.col("vertex"), -F.col("core")).otherwise(F.col("core")).alias("value"))
            heard = told.groupBy("vertex").agg(F.sort_array(F.collect_list("value"), asc=False).alias("values"))
            own, reaching = -F.element_at("values", -1), F.size(F.filter("values", lambda value, place: value > place))
            stepped = heard.select("vertex", F.least(own, reaching).alias("core"), (reaching < own).alias("fell"))
            cores = stepped.drop("fell")
        stepped = stepped.checkpoint()
        cores = stepped.drop("fell")
        if stepped.where("fell").isEmpty():
            break
    return cores.unionByName(near.where(F.size("neighbours") == 0).select("vertex", F.lit(0).alias("core")))
