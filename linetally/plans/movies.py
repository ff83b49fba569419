"""Queries over the movie catalogue table ``movie_rows``.

Columns used: ``line_id``, ``file_name``, ``line``, ``loaded_at``.  Each
query parses the raw lines with ``operators.movies.load_movies``; only the
columns a query needs are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linetally.operators import movies as mv
from linetally.sources.tables import MOVIE_ROWS, read_columns
from linetally.sources.writers import latest_version, write_kv, write_table, write_version


def _rows(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return read_columns(spark, root, MOVIE_ROWS, *cols)


def _movies(spark: SparkSession, root: str, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    return mv.load_movies(_rows(spark, root, *keep, "line"), keep=keep)


def movie_catalog_load(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The typed catalogue; with ``output``, also replaces that parquet table."""
    movies = _movies(spark, root)
    if output:
        write_table(movies, output)
    return movies


def movie_rejects(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """``line_id, line, reason`` for lines the movie jobs skip; optionally written to ``quarantine``."""
    rejects = mv.movie_rejects(_rows(spark, root, "line_id", "line"))
    if quarantine:
        write_table(rejects, quarantine)
    return rejects


def movies_rated_above(spark: SparkSession, root: str, rating: float = 8.0) -> DataFrame:
    """``line_id, movie_id, year, rating, genres`` for ratings strictly above ``rating``."""
    rated = mv.movies_rated_above(_movies(spark, root), rating)
    return rated.select("line_id", "movie_id", "year", "rating", "genres")


def movie_countries(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, movie_id, country, runtime_min`` for movies with a valid runtime."""
    return mv.movie_countries(_movies(spark, root)).select("line_id", "movie_id", "country", "runtime_min")


def movie_genres(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, movie_id, year, genre, year_genre, rating`` per listed genre."""
    return mv.movie_genres(_movies(spark, root)).select(
        "line_id", "movie_id", "year", "genre", "year_genre", "rating")


def movie_runtime_country_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Total runtime per country; with ``output``, also writes sorted ``country<TAB>total`` lines."""
    result = mv.runtime_by_country(_movies(spark, root, keep=()))
    if output:
        write_kv(result, output, "country", "total_runtime")
    return result


def movie_genre_year_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Movies rated above 8.0 per year_genre; with ``output``, also writes sorted lines."""
    result = mv.year_genre_counts(_movies(spark, root, keep=()), 8.0)
    if output:
        write_kv(result, output, "year_genre", "n")
    return result


def movie_latest_versions(spark: SparkSession, root: str, catalogue: str | None = None) -> DataFrame:
    """The latest delivered version of each movie id.

    With ``catalogue``, the versions are merged into that versioned catalogue
    table (see ``merge_latest_versions``) and the merged table is returned.
    """
    movies = _movies(spark, root, keep=("line_id", "loaded_at"))
    if catalogue:
        return merge_latest_versions(spark, movies, catalogue)
    return mv.latest_versions(movies)


def merge_latest_versions(spark: SparkSession, incoming: DataFrame, catalogue: str) -> DataFrame:
    """Upsert parsed movies (with ``loaded_at``) into the versioned catalogue at ``catalogue``.

    The newest snapshot and the incoming rows are reduced to the latest
    version per movie id and written as the next snapshot, so a rerun with
    the same input yields the same rows.  Returns the new snapshot.
    """
    current = latest_version(spark, catalogue)
    rows = incoming.select("movie_id", "line_id", "loaded_at", *mv.MOVIE_COLUMNS[1:])
    if current:
        rows = spark.read.parquet(current).select(*rows.columns).unionByName(rows)
    target = write_version(spark, mv.latest_versions(rows), catalogue)
    return spark.read.parquet(target)


def runtime_by_country_latest(spark: SparkSession, root: str) -> DataFrame:
    """``country, total_runtime, movies`` counting each movie once, in its latest version."""
    return mv.runtime_by_country_latest(movie_latest_versions(spark, root))


def year_genre_counts_latest(spark: SparkSession, root: str) -> DataFrame:
    """Movies rated above 8.0 per year_genre, each movie once in its latest version."""
    return mv.year_genre_counts(movie_latest_versions(spark, root), 8.0)


def country_runtime_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-country entries, total, mean, shortest and longest runtime."""
    return mv.country_runtime_stats(_movies(spark, root, keep=()))


def genre_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-genre rated entries, mean rating and entries above 8.0."""
    return mv.genre_rating_stats(_movies(spark, root, keep=()))


def top_genres_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The three genres with most movies rated above 8.0 in each year."""
    return mv.top_genres_by_year(_movies(spark, root, keep=()))


def movie_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines per file and reason, next to the file's non-header line count."""
    return mv.reject_summary(_rows(spark, root, "file_name", "line"))


def approx_runtime_quantiles_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile runtime per country."""
    return mv.runtime_quantiles_by_country(_movies(spark, root, keep=()))


def movie_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Movie ids delivered on several lines, with versions, files and load times."""
    movies = mv.load_movies(_rows(spark, root, "line_id", "file_name", "line", "loaded_at"),
                            keep=("line_id", "file_name", "line", "loaded_at"))
    return mv.duplicate_ids(movies)


def country_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Country names that differ only in case or surrounding white space."""
    return mv.country_name_variants(_movies(spark, root, keep=()))


def country_coproductions(spark: SparkSession, root: str) -> DataFrame:
    """Joint movie entries and their runtime for each pair of countries."""
    return mv.country_coproductions(_movies(spark, root, keep=()))
