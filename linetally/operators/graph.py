"""Probabilistic graph operators: strict edge-list parsing and expected degrees.

An edge-list line is ``src dst prob``: it is split at runs of whitespace
(trailing empty fields ignored, a leading empty field kept) and is
well-formed when it has at least three fields, fields 1 and 2 are signed
32-bit integers and field 3 is a number; extra fields are ignored.
Malformed lines are set apart with a reason instead of stopping the run.

The expected degree of a vertex is the sum of the probabilities of its
edges at or above a threshold: every kept edge adds its probability to both
endpoints, a self-loop twice, and repeated or reversed edges all count.
Degrees are one ``groupBy(vertex)`` with partial aggregation, so a hub
vertex is combined on the map side.  Global statistics are single-row
aggregates used as scalar subqueries; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.javatext import WHITESPACE, is_double, is_int32
from linetally.operators.common import check_probability, top_k, trunc_toward_zero

DEFAULT_THRESHOLD = 0.5
# Thresholds of the sweep: 0.1, 0.2, ..., 0.9 as the doubles nearest those decimals.
SWEEP_THRESHOLDS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)

_TRAILING_SPACE = "[" + WHITESPACE + r"]+\z"
_SEPARATOR = "[" + WHITESPACE + "]+"


def split_edge_lines(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """``keep`` columns, ``line``, parsed ``src, dst, prob`` and ``reason`` (NULL when well-formed).

    ``reason`` is the first that applies: too_few_fields, bad_src, bad_dst,
    bad_prob.  The field array comes out of a one-element ``explode``, so
    filters on the parsed columns run after the split instead of being pushed
    below it with the split copied into them.
    """
    line = F.col(col)
    keep = tuple(c for c in keep if c != "line")
    split = df.select(
        *keep, line.alias("line"),
        F.explode(F.array(F.split(F.regexp_replace(line, _TRAILING_SPACE, ""), _SEPARATOR))).alias("f"),
    )
    f0, f1, f2 = F.get("f", 0), F.get("f", 1), F.get("f", 2)
    reason = (F.when(F.size("f") < 3, "too_few_fields")
              .when(~is_int32(f0), "bad_src")
              .when(~is_int32(f1), "bad_dst")
              .when(~is_double(f2), "bad_prob"))
    return split.select(
        *keep, "line", reason.alias("reason"),
        f0.try_cast("int").alias("src"), f1.try_cast("int").alias("dst"), f2.try_cast("double").alias("prob"),
    )


def load_edges(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """``keep`` columns + ``src, dst, prob`` for every well-formed line (NaN and out-of-range kept)."""
    keep = tuple(c for c in keep if c != "line")
    parsed = split_edge_lines(df, col, keep)
    return parsed.where(F.col("reason").isNull()).select(*keep, "src", "dst", "prob")


def edge_line_rejects(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """``keep`` columns, ``line``, ``reason`` for every line that is not well-formed."""
    keep = tuple(c for c in keep if c != "line")
    parsed = split_edge_lines(df, col, keep)
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "line", "reason")


def is_probable(prob: Column, threshold: float) -> Column:
    """``prob >= threshold``; NaN never passes (Spark orders NaN above every number)."""
    return ~F.isnan(prob) & (prob >= F.lit(threshold))


def probable_edges(edges: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Edges with probability at least ``threshold`` (inclusive; must lie in [0, 1])."""
    t = check_probability(threshold)
    return edges.where(is_probable(F.col("prob"), t))


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Two rows per edge, one per endpoint (``vertex``); a self-loop gives two rows too."""
    return edges.select(F.explode(F.array("src", "dst")).alias("vertex"), "prob")


def expected_degrees(edges: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``vertex, degree``: sum of kept probabilities per endpoint."""
    kept = probable_edges(edges.select("src", "dst", "prob"), threshold)
    return edge_endpoints(kept).groupBy("vertex").agg(F.sum("prob").alias("degree"))


def _truncated_total(total: Column) -> Column:
    # the sum cut to three decimals toward zero, as the historical job stored it
    return trunc_toward_zero(total * F.lit(1000.0)) / F.lit(1000.0)


def mean_degree(degrees: DataFrame, truncate: bool = False) -> Column:
    """Scalar subquery: mean degree (NULL without vertices); ``truncate`` cuts the sum first."""
    total, n = F.sum("degree"), F.count(F.lit(1))
    mean = F.try_divide(_truncated_total(total) if truncate else total, n)
    return degrees.agg(mean).scalar()


def degree_stats(degrees: DataFrame) -> DataFrame:
    """One row: total_degree, n_vertices, mean_degree, mean_truncated, n_above, n_above_truncated."""
    mean, mean_t = mean_degree(degrees), mean_degree(degrees, truncate=True)
    agg = degrees.agg(
        F.sum("degree").alias("total_degree"),
        F.count(F.lit(1)).alias("n_vertices"),
        F.count(F.when(F.col("degree") > mean, 1)).alias("n_above"),
        F.count(F.when(F.col("degree") > mean_t, 1)).alias("n_above_truncated"),
    )
    return agg.select(
        F.coalesce(F.col("total_degree"), F.lit(0.0)).alias("total_degree"), "n_vertices",
        F.try_divide(F.col("total_degree"), F.col("n_vertices")).alias("mean_degree"),
        F.try_divide(_truncated_total(F.col("total_degree")), F.col("n_vertices")).alias("mean_truncated"),
        "n_above", "n_above_truncated",
    )


def above_mean_degree(df: DataFrame, stats: DataFrame | None = None, col: str = "degree",
                      truncate: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``col`` is strictly above the mean degree.

    The mean comes from ``stats`` (a ``degree_stats`` row: ``mean_degree``,
    or ``mean_truncated`` with ``truncate``) or, without ``stats``, from
    ``df`` itself as a table of degrees.  With no kept vertex the mean is
    NULL and no row passes.
    """
    if stats is None:
        mean = mean_degree(df, truncate)
    else:
        mean = stats.select("mean_truncated" if truncate else "mean_degree").scalar()
    return df.where(F.col(col) > mean)


def above_mean_as_shipped(all_edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """``src, dst_value``: every well-formed edge whose dst, as a double, exceeds the truncated mean.

    This is what the historical second phase produced, because it read the
    edge list instead of the degrees.
    """
    rows = all_edges.select("src", F.col("dst").cast("double").alias("dst_value"))
    return above_mean_degree(rows, degree_stats(degrees), col="dst_value", truncate=True)


def degree_threshold_sweep(edges: DataFrame, thresholds: tuple[float, ...] = SWEEP_THRESHOLDS) -> DataFrame:
    """Per threshold: kept edges, vertices, total and mean degree, in one pass.

    Each edge is placed in the band of the highest threshold it reaches and
    each vertex in the band of its most probable edge.  The figures of every
    vertex and one empty row per band are then summed per band, and the
    per-threshold figures are running sums from the top band down, so the
    edges are read once whatever the number of thresholds.
    """
    ts = tuple(sorted(check_probability(t) for t in thresholds))
    p = F.col("prob")
    band = sum((p >= F.lit(t)).cast("int") for t in ts)
    kept = edges.select("src", "dst", "prob").where(is_probable(p, ts[0]))
    ends = edge_endpoints(kept).select("vertex", "prob", band.alias("band"))
    bands = range(1, len(ts) + 1)
    per_vertex = ends.groupBy("vertex").agg(
        F.max("band").alias("top"),
        *(F.count_if(F.col("band") == i).alias(f"n_{i}") for i in bands),
        *(F.sum(F.when(F.col("band") == i, p)).alias(f"p_{i}") for i in bands))
    # every edge was counted at both of its ends
    rows = per_vertex.select(F.inline(F.array(*(F.struct(
        F.lit(i).alias("band"), F.col(f"n_{i}").alias("edges"), (F.coalesce(F.col(f"p_{i}"), F.lit(0.0)) / 2).alias("prob_sum"),
        (F.col("top") == i).cast("int").alias("vertices")) for i in bands))))
    empty_bands = edges.sparkSession.range(1, len(ts) + 1).select(
        F.col("id").cast("int").alias("band"), F.lit(0).alias("edges"), F.lit(0.0).alias("prob_sum"),
        F.lit(0).alias("vertices"))
    per_band = rows.unionByName(empty_bands).groupBy("band").agg(
        (F.sum("edges") / 2).cast("bigint").alias("edges"), F.sum("prob_sum").alias("prob_sum"), F.sum("vertices").alias("vertices"))
    downward = Window.orderBy(F.col("band").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    threshold = F.element_at(F.array(*[F.lit(t) for t in ts]), F.col("band"))
    cum = per_band.select(
        threshold.alias("threshold"),
        F.sum("edges").over(downward).cast("bigint").alias("edges"),
        F.sum("vertices").over(downward).cast("bigint").alias("vertices"),
        (F.sum("prob_sum").over(downward) * 2.0).alias("total_degree"),
    )
    return cum.select("threshold", "edges", "vertices", "total_degree",
                      F.try_divide(F.col("total_degree"), F.col("vertices")).alias("mean_degree"))


def top_degree_vertices(degrees: DataFrame, k: int = 20) -> DataFrame:
    """``rank, vertex, degree``: the ``k`` highest degrees, ties to the smaller vertex id."""
    ranked = top_k(degrees, [F.col("degree").desc(), F.col("vertex").asc()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "vertex", "degree")


def degree_histogram(degrees: DataFrame) -> DataFrame:
    """``bucket, vertices``: vertices per unit-wide degree bucket ``floor(degree)``."""
    return degrees.groupBy(F.floor("degree").cast("bigint").alias("bucket")).agg(
        F.count(F.lit(1)).alias("vertices"))


def distinct_neighbor_counts(edges: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``vertex, neighbors, kept_edges, degree`` over kept edges.

    Each kept edge gives one (vertex, neighbour) row per endpoint, a
    self-loop one row carrying twice its probability.  Reducing to distinct
    (vertex, neighbour) pairs first collapses repeated edges map-side; the
    second aggregation then counts pairs per vertex.
    """
    kept = probable_edges(edges.select("src", "dst", "prob"), threshold)
    s, d, p = F.col("src"), F.col("dst"), F.col("prob")
    loop = F.array(F.struct(s.alias("vertex"), d.alias("nbr"), (p * 2.0).alias("w")))
    both = F.array(F.struct(s.alias("vertex"), d.alias("nbr"), p.alias("w")),
                   F.struct(d.alias("vertex"), s.alias("nbr"), p.alias("w")))
    rows = kept.select(F.inline(F.when(s == d, loop).otherwise(both)))
    pairs = rows.groupBy("vertex", "nbr").agg(F.sum("w").alias("w"), F.count(F.lit(1)).alias("touches"))
    return pairs.groupBy("vertex").agg(
        F.count(F.lit(1)).alias("neighbors"),
        F.sum("touches").cast("bigint").alias("kept_edges"),
        F.sum("w").alias("degree"),
    )


def degree_quantiles(degrees: DataFrame, accuracy: int = 10000) -> DataFrame:
    """One row: ``n_vertices`` and approximate p50, p90, p99 of the degrees (rank error <= n/accuracy)."""
    agg = degrees.agg(F.count(F.lit(1)).alias("n_vertices"),
                      F.percentile_approx("degree", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("n_vertices", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def edge_file_summary(df: DataFrame, col: str = "line", threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per file: lines, malformed lines, probable edges, self-loops, first load time."""
    t = check_probability(threshold)
    parsed = split_edge_lines(df, col, keep=("file_name", "loaded_at"))
    ok = F.col("reason").isNull()
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~ok, 1)).alias("malformed"),
        F.count(F.when(ok & is_probable(F.col("prob"), t), 1)).alias("probable"),
        F.count(F.when(ok & (F.col("src") == F.col("dst")), 1)).alias("self_loops"),
        F.min("loaded_at").alias("first_loaded"),
    )
