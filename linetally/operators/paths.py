"""Most reliable paths from one vertex of a probabilistic graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.common import check_probability, join_spread
from linetally.operators.graph import DEFAULT_THRESHOLD, probable_edges
from linetally.session import ensure_dataframe_checkpoint_dir


def most_probable_paths(edges: DataFrame, source: int = 1, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``vertex, probability`` of the most reliable path from ``source`` to each vertex that has one.

    Edges (src, dst, prob) count from ``threshold`` up to a probability of 1,
    in both directions.  A path has the product of its edges' probabilities; the
    source itself has 1.  Self-loops play no part, and without another edge at
    the source the result is empty.

    Each round extends the paths to those vertices only whose probability rose
    in the round before.  It is stored, so a lost executor costs one round.
    """
    ensure_dataframe_checkpoint_dir(edges.sparkSession)
    kept = probable_edges(edges, check_probability(threshold)).where("prob <= 1 and src != dst")
    steps = kept.select(F.inline(F.array(F.struct(F.col("src").alias("vertex"), F.col("dst").alias("next"), "prob"),
                                         F.struct(F.col("dst").alias("vertex"), F.col("src").alias("next"), "prob"))))
    steps = steps.groupBy("vertex", "next").agg(F.max("prob").alias("prob")).checkpoint()

    reached = steps.where(F.col("vertex") == source).select("vertex", F.lit(1.0).alias("probability")).distinct().checkpoint()
    risen = reached
    while not risen.isEmpty():
        # a hub's edges are dealt over several tasks
        offers = join_spread(steps, risen.select("vertex", "probability"), ["vertex"], "next").groupBy(
            F.col("next").alias("vertex")).agg(F.max(F.col("probability") * F.col("prob")).alias("offer"))
        better = F.col("probability").isNull() | (F.col("offer") > F.col("probability"))
        stepped = reached.join(offers, "vertex", "full").select(
            "vertex", F.greatest("probability", "offer").alias("probability"),
            (F.col("offer").isNotNull() & better).alias("rose")).checkpoint()
        reached, risen = stepped.drop("rose"), stepped.where("rose")
    return reached
