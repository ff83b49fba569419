"""The five analyses straight from raw text files to sorted result folders.

For data that arrives as plain files rather than landed tables: a book or
folder of books, a movie CSV, a sequence file and a whitespace-separated
edge list.  Files are read with ``sources.text_files.read_lines`` (one row
per line, LF/CR/CRLF line ends) and each result is written as sorted
``key<TAB>value`` lines, replacing earlier output.  Every function also
returns its result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linetally.operators import graph as g
from linetally.operators import movies as mv
from linetally.operators import numeronyms as nym
from linetally.operators import sequences as seq
from linetally.operators.common import check_probability
from linetally.plans.graph import load_edges_with_quarantine, read_degrees
from linetally.sources.text_files import read_lines
from linetally.sources.writers import write_kv


def numeronym_counts_from_text(spark: SparkSession, path: str, output: str | None = None,
                               min_count: int = 10) -> DataFrame:
    """Numeronyms seen at least ``min_count`` times in the text at ``path``."""
    result = nym.numeronym_counts(read_lines(spark, path), "line", min_count)
    if output:
        write_kv(result, output, "numeronym", "n")
    return result


def runtime_by_country_from_csv(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Total runtime per country of the movie CSV at ``path``."""
    result = mv.runtime_by_country(mv.load_movies(read_lines(spark, path), keep=()))
    if output:
        write_kv(result, output, "country", "total_runtime")
    return result


def year_genre_counts_from_csv(spark: SparkSession, path: str, output: str | None = None,
                               rating: float = 8.0) -> DataFrame:
    """Movies rated strictly above ``rating`` per year_genre in the movie CSV at ``path``."""
    result = mv.year_genre_counts(mv.load_movies(read_lines(spark, path), keep=()), rating)
    if output:
        write_kv(result, output, "year_genre", "n")
    return result


def kmer_counts_from_text(spark: SparkSession, path: str, output: str | None = None,
                          ks: tuple[int, ...] = seq.DEFAULT_KS) -> DataFrame:
    """K-mer counts of the sequence lines at ``path``."""
    result = seq.kmer_counts(read_lines(spark, path), ks=ks)
    if output:
        write_kv(result, output, "kmer", "n")
    return result


def expected_degrees_from_text(spark: SparkSession, path: str, output: str | None = None,
                               above_mean_output: str | None = None, quarantine: str | None = None,
                               threshold: float = g.DEFAULT_THRESHOLD) -> DataFrame:
    """Expected degrees of the edge list at ``path``; optionally the vertices above the mean.

    Malformed lines go to ``quarantine`` (line and reason) when given.  The
    second phase reads the degrees back from ``output`` when it was written.
    """
    t = check_probability(threshold)
    lines = read_lines(spark, path)
    if quarantine:
        edges = load_edges_with_quarantine(spark, lines, quarantine, keep=())
    else:
        edges = g.load_edges(lines, keep=())
    degrees = g.expected_degrees(edges, t)
    if output:
        write_kv(degrees, output, "vertex", "degree")
        degrees = read_degrees(spark, output)
    if above_mean_output:
        write_kv(g.above_mean_degree(degrees), above_mean_output, "vertex", "degree")
    return degrees
