"""Queries over the edge-list table ``edge_lines``.

Columns used: ``line_id``, ``file_name``, ``line_no``, ``line``,
``loaded_at``.  All files together form one undirected graph; malformed
lines are quarantined, never fatal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import graph as g
from linetally.operators import cores, paths, triangles
from linetally.operators.common import check_probability, once_per_line
from linetally.operators.components import connected_components
from linetally.session import ensure_dataframe_checkpoint_dir
from linetally.sources.tables import EDGE_LINES, read_columns
from linetally.sources.writers import write_kv, write_table


def _rows(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return read_columns(spark, root, EDGE_LINES, *cols)


def _edges(spark: SparkSession, root: str, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    return g.load_edges(_rows(spark, root, *keep, "line"), keep=keep)


def _degrees(spark: SparkSession, root: str, threshold: float = g.DEFAULT_THRESHOLD) -> DataFrame:
    return g.expected_degrees(_edges(spark, root, keep=()), threshold)


def load_edges_with_quarantine(spark: SparkSession, rows: DataFrame, quarantine: str,
                               keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Parse edge lines once, write the malformed ones to ``quarantine``, return the edges.

    The parsed lines (``keep`` columns, reason and three numbers, far smaller
    than the text) are checkpointed to the shared checkpoint folder, so the
    text is read and split once for both outputs.  The quarantine table holds
    the ``keep`` columns (or the line itself when none are kept) and the reason.
    """
    ensure_dataframe_checkpoint_dir(spark)
    ids = list(keep) if keep else ["line"]
    parsed = g.split_edge_lines(rows, keep=keep).select(
        *ids, "reason", "src", "dst", "prob").checkpoint()
    write_table(parsed.where(F.col("reason").isNotNull()).select(*ids, "reason"), quarantine)
    return parsed.where(F.col("reason").isNull()).select(*keep, "src", "dst", "prob")


def read_degrees(spark: SparkSession, path: str) -> DataFrame:
    """Degrees written by ``graph_expected_degree_job`` as ``vertex<TAB>degree`` lines."""
    parts = F.split(F.col("value"), "\t")
    return spark.read.text(path).select(parts[0].cast("int").alias("vertex"),
                                        parts[1].cast("double").alias("degree"))


def graph_expected_degree_job(spark: SparkSession, root: str, threshold: float = g.DEFAULT_THRESHOLD,
                              output: str | None = None, quarantine: str | None = None,
                              stats_output: str | None = None) -> DataFrame:
    """Expected degree per vertex over edges with probability >= ``threshold``.

    With ``quarantine`` the malformed lines are written there (line id and
    reason); with ``output`` the degrees are written as sorted
    ``vertex<TAB>degree`` lines; with ``stats_output`` the degree sum and
    vertex count for the second phase are written as a one-row table.
    """
    t = check_probability(threshold)
    if quarantine:
        edges = load_edges_with_quarantine(spark, _rows(spark, root, "line_id", "line"), quarantine)
    else:
        edges = g.load_edges(_rows(spark, root, "line"), keep=())
    degrees = g.expected_degrees(edges, t)
    if output:
        write_kv(degrees, output, "vertex", "degree")
        degrees = read_degrees(spark, output)
    if stats_output:
        write_table(g.degree_stats(degrees).select("total_degree", "n_vertices"), stats_output)
    return degrees


def graph_above_mean_job(spark: SparkSession, root: str, threshold: float = g.DEFAULT_THRESHOLD,
                         degrees_output: str | None = None, output: str | None = None) -> DataFrame:
    """Vertices whose expected degree is strictly above the exact mean degree.

    With ``degrees_output`` the degree phase is written first and this phase
    reads its result back; with ``output`` the rows are written as sorted
    ``vertex<TAB>degree`` lines.
    """
    degrees = graph_expected_degree_job(spark, root, threshold, output=degrees_output)
    above = g.above_mean_degree(degrees)
    if output:
        write_kv(above, output, "vertex", "degree")
    return above


def graph_above_mean_as_shipped(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """``src, dst_value``: well-formed edge lines whose dst exceeds the truncated mean degree."""
    edges = _edges(spark, root, keep=())
    result = g.above_mean_as_shipped(edges, g.expected_degrees(edges, g.DEFAULT_THRESHOLD))
    if output:
        write_kv(result, output, "src", "dst_value")
    return result


def edge_list_load(spark: SparkSession, root: str, output: str | None = None,
                   quarantine: str | None = None) -> DataFrame:
    """``line_id, src, dst, prob`` for every well-formed line; optionally written with its rejects."""
    if quarantine:
        edges = load_edges_with_quarantine(spark, _rows(spark, root, "line_id", "line"), quarantine)
    else:
        edges = g.load_edges(_rows(spark, root, "line_id", "line"))
    if output:
        write_table(edges, output)
    return edges


def edge_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, file_name, line_no, line, reason`` for malformed lines."""
    keep = ("line_id", "file_name", "line_no")
    return g.edge_line_rejects(_rows(spark, root, *keep, "line"), keep=keep).select(
        *keep, "line", "reason")


def probable_edges(spark: SparkSession, root: str, threshold: float = g.DEFAULT_THRESHOLD) -> DataFrame:
    """``line_id, src, dst, prob`` with probability >= ``threshold``."""
    return g.probable_edges(_edges(spark, root), threshold)


def degree_stats(spark: SparkSession, root: str) -> DataFrame:
    """Sum, vertex count, exact and truncated mean of the degrees, and vertices above each."""
    return g.degree_stats(_degrees(spark, root))


def degree_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Edges, vertices, total and mean degree for thresholds 0.1 to 0.9."""
    return g.degree_threshold_sweep(_edges(spark, root, keep=()))


def top_degree_vertices(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """``rank, vertex, degree`` of the ``k`` highest expected degrees."""
    return g.top_degree_vertices(_degrees(spark, root), k)


def degree_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Vertices per unit-wide degree bucket."""
    return g.degree_histogram(_degrees(spark, root))


def distinct_neighbor_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct neighbours, kept edge rows and degree per vertex."""
    return g.distinct_neighbor_counts(_edges(spark, root, keep=()))


def probable_components(spark: SparkSession, root: str, threshold: float = g.DEFAULT_THRESHOLD) -> DataFrame:
    """``vertex, component, size`` of the graph of edges at or above ``threshold``."""
    return connected_components(g.probable_edges(_edges(spark, root, keep=()), threshold))


def approx_degree_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Vertex count and approximate 50th, 90th and 99th percentile degree."""
    return g.degree_quantiles(_degrees(spark, root))


def edge_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per file: lines, malformed lines, probable edges, self-loops, first load time."""
    return g.edge_file_summary(_rows(spark, root, "file_name", "line", "loaded_at"))


def expected_degrees_distinct_lines(spark: SparkSession, root: str,
                                    threshold: float = g.DEFAULT_THRESHOLD) -> DataFrame:
    """Expected degrees with each delivered line counted once.

    Lines are parsed and thresholded first, so only kept edges (line id and
    three numbers) are shuffled to drop the copies.
    """
    kept = g.probable_edges(_edges(spark, root), threshold)
    return g.expected_degrees(once_per_line(kept), threshold)


def expected_triangles(spark: SparkSession, root: str, threshold: float = g.DEFAULT_THRESHOLD) -> DataFrame:
    """Number and expected number of triangles through each vertex."""
    return triangles.expected_triangles(_edges(spark, root, keep=()), threshold)


def most_probable_paths(spark: SparkSession, root: str, source: int = 1, threshold: float = g.DEFAULT_THRESHOLD) -> DataFrame:
    """Probability of the most reliable path from ``source`` to each vertex it reaches."""
    return paths.most_probable_paths(_edges(spark, root, keep=()), source, threshold)


def vertex_core_numbers(spark: SparkSession, root: str, threshold: float = g.DEFAULT_THRESHOLD) -> DataFrame:
    """Core number of each vertex, to tell dense groups from single hubs."""
    return cores.vertex_core_numbers(_edges(spark, root, keep=()), threshold)
