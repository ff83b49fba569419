"""The streaming jobs: numeronym counts (overall and per load day), k-mer
counts, runtime per country, expected degrees and the catalogue load.

Each job has a ``start_*`` function that starts its streaming queries over
a landing path and a work folder, and a reader of its current result.  The
``streaming_*`` functions take ``(spark, root)``, stream the stored table
to completion in a fresh work folder below the checkpoint root and return
the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linetally.operators import graph as g
from linetally.operators import movies as mv
from linetally.operators import sequences as seq
from linetally.operators.common import check_positive_int, check_probability
from linetally.operators.numeronyms import numeronym_occurrences
from linetally.session import new_run_folder
from linetally.sources.tables import BOOK_LINES, EDGE_LINES, GENOME_LINES, MOVIE_ROWS, stream_path
from linetally.streaming.totals import (
    await_all,
    compact_totals,
    current_totals,
    read_appended,
    read_stream,
    start_append,
    start_quarantine,
    start_totals,
)

_DAY_MICROS = 86_400_000_000

# Keys, values and schema of the totals each job publishes.
NUMERONYM_TOTALS = (("numeronym",), ("n",), "numeronym string, n bigint")
NUMERONYM_DAILY_TOTALS = (("day", "numeronym"), ("n",), "day date, numeronym string, n bigint")
KMER_TOTALS = (("kmer",), ("n",), "kmer string, n bigint")
RUNTIME_TOTALS = (("country",), ("total_runtime",), "country string, total_runtime bigint")
DEGREE_TOTALS = (("vertex",), ("degree",), "vertex int, degree double")


def compact(spark: SparkSession, work: str, totals: tuple) -> int | None:
    """Snapshot the current totals of a job (one of the ``*_TOTALS`` specs) in ``work``."""
    keys, values, schema = totals
    return compact_totals(spark, work, keys, values, schema)


# numeronym counts -----------------------------------------------------------

def start_numeronym_counts(spark: SparkSession, source: str, work: str, trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the running numeronym totals over the ``book_lines`` files landing at ``source``."""
    lines = read_stream(spark, source, BOOK_LINES, max_files_per_trigger).select("line")
    counts = numeronym_occurrences(lines).groupBy("numeronym").agg(F.count(F.lit(1)).alias("n"))
    return [start_totals(counts, work, trigger=trigger)]


def numeronym_totals(spark: SparkSession, work: str, min_count: int = 10) -> DataFrame:
    """Running totals with at least ``min_count`` occurrences."""
    check_positive_int(min_count, "min_count")
    totals = current_totals(spark, work, *NUMERONYM_TOTALS)
    return totals.where(F.col("n") >= min_count)


def streaming_numeronym_counts(spark: SparkSession, root: str, min_count: int = 10) -> DataFrame:
    """Numeronym counts of ``book_lines`` read as a stream."""
    check_positive_int(min_count, "min_count")
    work = new_run_folder(spark, "numeronym-counts")
    await_all(start_numeronym_counts(spark, stream_path(root, BOOK_LINES), work))
    return numeronym_totals(spark, work, min_count)


# numeronym counts per UTC load day -------------------------------------------

def utc_day(ts: F.Column) -> F.Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int"))


def start_numeronym_daily(spark: SparkSession, source: str, work: str, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the running numeronym totals per UTC load day (rows without a load time left out)."""
    lines = read_stream(spark, source, BOOK_LINES, max_files_per_trigger)
    dated = lines.where(F.col("loaded_at").isNotNull()).select(utc_day(F.col("loaded_at")).alias("day"), "line")
    counts = numeronym_occurrences(dated, keep=("day",)).groupBy("day", "numeronym").agg(
        F.count(F.lit(1)).alias("n"))
    return [start_totals(counts, work, trigger=trigger)]


def numeronym_daily_totals(spark: SparkSession, work: str) -> DataFrame:
    """Current ``day, numeronym, n`` totals of a daily numeronym stream."""
    return current_totals(spark, work, *NUMERONYM_DAILY_TOTALS)


def streaming_numeronym_daily(spark: SparkSession, root: str) -> DataFrame:
    """Numeronym counts per UTC load day of ``book_lines`` read as a stream."""
    work = new_run_folder(spark, "numeronym-daily")
    await_all(start_numeronym_daily(spark, stream_path(root, BOOK_LINES), work))
    return numeronym_daily_totals(spark, work)


# k-mer counts --------------------------------------------------------------

def start_kmer_counts(spark: SparkSession, source: str, work: str, trigger: dict | None = None,
                      max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the running 2-, 3- and 4-mer totals over ``genome_lines`` files landing at ``source``."""
    lines = read_stream(spark, source, GENOME_LINES, max_files_per_trigger).select("line")
    return [start_totals(seq.kmer_counts(lines), work, trigger=trigger)]


def kmer_totals(spark: SparkSession, work: str) -> DataFrame:
    """Current ``kmer, n`` totals of a k-mer stream."""
    return current_totals(spark, work, *KMER_TOTALS)


def streaming_kmer_counts(spark: SparkSession, root: str) -> DataFrame:
    """2-, 3- and 4-mer counts of ``genome_lines`` read as a stream."""
    work = new_run_folder(spark, "kmer-counts")
    await_all(start_kmer_counts(spark, stream_path(root, GENOME_LINES), work))
    return kmer_totals(spark, work)


# runtime per country ---------------------------------------------------------

def start_runtime_by_country(spark: SparkSession, source: str, work: str, trigger: dict | None = None,
                             max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the running runtime totals per country and the quarantine of rejected catalogue lines."""
    rows = read_stream(spark, source, MOVIE_ROWS, max_files_per_trigger).select("line_id", "line")
    totals = mv.runtime_by_country(mv.load_movies(rows))
    rejects = mv.movie_rejects(rows)
    return [start_totals(totals, work, trigger=trigger), start_quarantine(rejects, work, trigger)]


def runtime_totals(spark: SparkSession, work: str) -> DataFrame:
    """Current ``country, total_runtime`` totals of a runtime stream."""
    return current_totals(spark, work, *RUNTIME_TOTALS)


def streaming_runtime_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Runtime per country of ``movie_rows`` read as a stream; rejects quarantined."""
    work = new_run_folder(spark, "runtime-by-country")
    await_all(start_runtime_by_country(spark, stream_path(root, MOVIE_ROWS), work))
    return runtime_totals(spark, work)


# expected degrees ------------------------------------------------------------

def start_expected_degrees(spark: SparkSession, source: str, work: str, threshold: float = 0.5,
                           trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the running expected degrees and the quarantine of malformed edge lines."""
    t = check_probability(threshold)
    rows = read_stream(spark, source, EDGE_LINES, max_files_per_trigger).select(
        "line_id", "file_name", "line_no", "line")
    degrees = g.expected_degrees(g.load_edges(rows), t)
    rejects = g.edge_line_rejects(rows, keep=("line_id", "file_name", "line_no"))
    return [start_totals(degrees, work, trigger=trigger), start_quarantine(rejects, work, trigger)]


def degree_totals(spark: SparkSession, work: str) -> DataFrame:
    """Current ``vertex, degree`` totals of an expected-degree stream."""
    return current_totals(spark, work, *DEGREE_TOTALS)


def streaming_expected_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Expected degrees of ``edge_lines`` read as a stream; malformed lines quarantined."""
    work = new_run_folder(spark, "expected-degrees")
    await_all(start_expected_degrees(spark, stream_path(root, EDGE_LINES), work))
    return degree_totals(spark, work)


# catalogue load ----------------------------------------------------------------

CATALOGUE_SCHEMA = ("line_id bigint, movie_id string, year string, runtime_min bigint, "
                    "genres array<string>, rating double, countries array<string>")
MOVIE_REJECT_SCHEMA = "line_id bigint, line string, reason string"


def start_catalog_load(spark: SparkSession, source: str, work: str, trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start appending parsed catalogue rows, and rejected lines, as catalogue lines land."""
    rows = read_stream(spark, source, MOVIE_ROWS, max_files_per_trigger).select("line_id", "line")
    return [
        start_append(mv.load_movies(rows), f"{work}/catalogue", f"{work}/checkpoints/catalogue", trigger),
        start_quarantine(mv.movie_rejects(rows), work, trigger),
    ]


def catalogue_rows(spark: SparkSession, work: str) -> DataFrame:
    """Rows committed so far by a catalogue stream."""
    return read_appended(spark, f"{work}/catalogue", CATALOGUE_SCHEMA)


def streaming_movie_catalog_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed catalogue appended batch by batch from ``movie_rows`` read as a stream."""
    work = new_run_folder(spark, "catalogue-load")
    await_all(start_catalog_load(spark, stream_path(root, MOVIE_ROWS), work))
    return catalogue_rows(spark, work)
