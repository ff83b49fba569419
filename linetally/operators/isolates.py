"""Groups of related isolates by the composition of their sequences."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.operators.common import check_positive_int
from linetally.operators.sequences import acgt_kmer_counts_by_sample, all_acgt_kmers
from linetally.session import ensure_dataframe_checkpoint_dir

_STARTS = 10
_MOST_STARTS = 100


def sample_profiles(df: DataFrame, k: int = 4) -> DataFrame:
    """``sample, profile``: the share of each k-mer over A, C, G, T, in alphabetical order.

    A sample without any such k-mer has no row.
    """
    counts = acgt_kmer_counts_by_sample(df, ks=(k,))
    kmers = F.array(*(F.lit(row.kmer) for row in all_acgt_kmers(df.sparkSession, (k,)).orderBy("kmer").collect()))
    found = counts.groupBy("sample").agg(F.map_from_entries(F.collect_list(F.struct("kmer", "n"))).alias("n"), F.sum("n").alias("total"))
    share = F.transform(kmers, lambda kmer: F.coalesce(F.try_element_at("n", kmer), F.lit(0)) / F.col("total"))
    return found.select("sample", share.alias("profile"))


def isolate_clusters(df: DataFrame, clusters: int = 5) -> DataFrame:
    """``sample, cluster, distance`` for rows ``sample, line``: related samples have the same cluster.

    Samples are grouped by k-means over their 4-mer shares, and ``distance`` is
    that of a sample from the mean of its cluster.  With fewer different profiles
    than ``clusters``, each profile is a cluster.  The best of several starts is
    taken, as a single one can end in a poor grouping.
    """
    check_positive_int(clusters, "clusters")
    ensure_dataframe_checkpoint_dir(df.sparkSession)
    profiles = sample_profiles(df).checkpoint()
    different = profiles.select("profile").distinct().limit(clusters + 1).checkpoint()
    if different.count() <= clusters:
        # at most ``clusters`` rows
        numbered = different.select("profile", (F.row_number().over(Window.orderBy("profile")) - 1).alias("cluster"))
        return profiles.join(numbered, "profile").select("sample", "cluster", F.lit(0.0).alias("distance"))

    points = profiles.withColumn("features", array_to_vector("profile")).persist()
    best = None
    for seed in range(_MOST_STARTS):
        model = KMeans(k=clusters, seed=seed, maxIter=1000, tol=1e-9, initSteps=5, predictionCol="cluster").fit(points)
        # a start with too few different points leaves clusters out
        whole = len(model.clusterCenters()) == clusters and all(model.summary.clusterSizes)
        if whole and (best is None or model.summary.trainingCost < best.summary.trainingCost):
            best = model
        if best is not None and seed + 1 >= _STARTS:
            break
    points.unpersist()
    if best is None:
        raise RuntimeError(f"no start led to {clusters} clusters")
    grouped = best.transform(profiles.withColumn("features", array_to_vector("profile")))
    means = grouped.groupBy("cluster").agg(vector_to_array(Summarizer.mean(F.col("features"))).alias("mean"))
    squares = F.zip_with("profile", "mean", lambda x, y: (x - y) * (x - y))
    return grouped.join(F.broadcast(means), "cluster").select(
        "sample", "cluster", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)).alias("distance"))
