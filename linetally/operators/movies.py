"""Movie catalogue operators: parse raw CSV lines, reject, filter, expand, aggregate.

Raw lines follow the header
``imdbID,Title,Year,Runtime,Genre,Director,imdbRating,imdbVotes,Country,Language``.
Parsing (``load_movies``) keeps the historical rules of the catalogue jobs:

* a line starting with ``imdbID`` is a header and is skipped;
* fields are split at commas outside double quotes, quotes stay in fields;
* fields that are exactly empty are removed *before* positions are
  counted, so an empty title shifts every later column to the left;
* fewer than nine remaining fields rejects the line;
* field 2 is the year (trimmed text), 3 the runtime (digits only), 4 the
  genre list, 6 the rating and 8 the country list.

Each column's parse failure is a NULL in its own column, so the runtime
jobs do not lose lines with a bad rating and vice versa.

Every aggregate here is a single ``groupBy`` with partial aggregation; a
hot key (``USA`` in ~40% of movies, ``Drama``) is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.csv import csv_fields, has_odd_quotes
from linetally.functions.javatext import int64_digits, java_trim, parse_double
from linetally.operators.common import check_number, top_k_per_group

HEADER_PREFIX = "imdbID"
MIN_FIELDS = 9
MOVIE_COLUMNS = ("movie_id", "year", "runtime_min", "genres", "rating", "countries")


def genre_list(field: Column) -> Column:
    """Genres: quotes deleted, trailing commas stripped, split at commas, each trimmed.

    Empty names are kept (``" , Drama"`` has an empty genre); a field made
    only of commas has no genre at all.
    """
    unquoted = F.translate(field, '"', "")
    stripped = F.regexp_replace(unquoted, r",+\z", "")
    names = F.transform(F.split(stripped, ","), java_trim)
    return F.when((stripped == "") & (unquoted != ""), F.array().cast("array<string>")).otherwise(names)


def country_list(field: Column) -> Column:
    """Countries: quotes deleted, split at commas, each trimmed, empty names dropped."""
    names = F.transform(F.split(F.translate(field, '"', ""), ","), java_trim)
    return F.filter(names, lambda name: name != "")


def split_movie_lines(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Non-header lines with their field array: ``keep`` columns, ``line``, ``fields``, ``n_fields``.

    The field array comes out of a one-element ``explode``.  That makes it
    a materialized column, so filters on it are evaluated after the split
    rather than pushed below it with the split regex copied into them.
    """
    line = F.col(col)
    keep = tuple(c for c in keep if c != "line")
    body = df.where(~line.startswith(HEADER_PREFIX))
    split = body.select(
        *keep, line.alias("line"),
        F.explode(F.array(F.struct(
            csv_fields(line).alias("fields"),
            has_odd_quotes(line).alias("odd_quotes"),
        ))).alias("parts"),
    )
    return split.select(
        *keep, "line",
        F.col("parts.fields").alias("fields"),
        F.col("parts.odd_quotes").alias("odd_quotes"),
        F.size("parts.fields").alias("n_fields"),
    )


def _typed_columns(fields: Column, odd_quotes: Column) -> list[Column]:
    f0 = F.get(fields, 0)
    return [
        F.when(odd_quotes, F.substring(f0, 2, 1 << 30)).otherwise(f0).alias("movie_id"),
        java_trim(F.get(fields, 2)).alias("year"),
        int64_digits(F.get(fields, 3)).alias("runtime_min"),
        genre_list(F.get(fields, 4)).alias("genres"),
        parse_double(java_trim(F.get(fields, 6))).alias("rating"),
        country_list(F.get(fields, 8)).alias("countries"),
    ]


def load_movies(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Typed catalogue: ``keep`` columns + movie_id, year, runtime_min, genres, rating, countries.

    One row per data line with at least nine non-empty fields, repeats included.
    """
    split = split_movie_lines(df, col, keep).where(F.col("n_fields") >= MIN_FIELDS)
    return split.select(*keep, *_typed_columns(F.col("fields"), F.col("odd_quotes")))


def _reason_array() -> Column:
    too_few = F.col("n_fields") < MIN_FIELDS
    fields = F.col("fields")
    runtime = int64_digits(F.get(fields, 3))
    rating = parse_double(java_trim(F.get(fields, 6)))
    return F.when(too_few, F.array(F.lit("too_few_fields"))).otherwise(F.array_compact(F.array(
        F.when(runtime.isNull(), F.lit("bad_runtime")),
        F.when(rating.isNull(), F.lit("bad_rating")),
    )))


def movie_rejects(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """``keep`` columns, ``line``, ``reason``: one row per skipped line and reason.

    Reasons: ``too_few_fields`` (alone), else ``bad_runtime`` and/or
    ``bad_rating``.  Header lines are not rejects.
    """
    split = split_movie_lines(df, col, keep)
    return split.select(*keep, "line", F.explode(_reason_array()).alias("reason"))


def reject_summary(df: DataFrame, col: str = "line") -> DataFrame:
    """``file_name, reason, n, lines``: rejected rows per file and reason.

    One aggregation per file counts all non-header lines and each reason at
    once; the per-reason counts are then unpivoted, keeping non-zero ones.
    """
    split = split_movie_lines(df, col, keep=("file_name",))
    reasons = _reason_array()
    per_file = split.select("file_name", reasons.alias("reasons")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.sum(F.array_contains("reasons", r).cast("long")).alias(r)
          for r in ("too_few_fields", "bad_runtime", "bad_rating")],
    )
    long = per_file.select(
        "file_name", "lines",
        F.explode(F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("n"))
                            for r in ("too_few_fields", "bad_runtime", "bad_rating")])).alias("r"),
    )
    return long.where(F.col("r.n") > 0).select("file_name", "r.reason", "r.n", "lines")


def _explode_list(col: str) -> Column:
    # List entries are never NULL, so the outer explode followed by a NOT NULL
    # filter gives the plain explode's rows.  The outer form keeps Spark from
    # inferring a "list not empty" filter that would rebuild the list below it.
    return F.explode_outer(col)


def is_above(rating: Column, bound: float) -> Column:
    """Rating strictly above ``bound``; NULL and NaN never pass."""
    return rating.isNotNull() & ~F.isnan(rating) & (rating > F.lit(bound))


def movies_rated_above(movies: DataFrame, rating: float = 8.0) -> DataFrame:
    """Movies whose rating is strictly above ``rating`` (8.0 itself fails)."""
    bound = check_number(rating, "rating")
    return movies.where(is_above(F.col("rating"), bound))


def movie_countries(movies: DataFrame) -> DataFrame:
    """One row per listed country of each movie with a valid runtime; adds ``country``."""
    valid = movies.where(F.col("runtime_min").isNotNull())
    return valid.withColumn("country", _explode_list("countries")).where(F.col("country").isNotNull())


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per listed genre (empty names and repeats kept); adds ``genre, year_genre``."""
    exploded = movies.withColumn("genre", _explode_list("genres")).where(F.col("genre").isNotNull())
    return exploded.withColumn("year_genre", F.concat(F.col("year"), F.lit("_"), F.col("genre")))


def runtime_by_country(movies: DataFrame) -> DataFrame:
    """``country, total_runtime``: every listed country gets the movie's full runtime."""
    rows = movie_countries(movies.select("runtime_min", "countries"))
    return rows.groupBy("country").agg(F.sum("runtime_min").cast("bigint").alias("total_runtime"))


def year_genre_counts(movies: DataFrame, rating: float = 8.0) -> DataFrame:
    """``year_genre, n``: (movie, genre) entries rated strictly above ``rating``."""
    rated = movies_rated_above(movies.select("year", "genres", "rating"), rating)
    return movie_genres(rated).groupBy("year_genre").agg(F.count(F.lit(1)).alias("n"))


def latest_versions(movies: DataFrame) -> DataFrame:
    """One row per ``movie_id``: the version with the greatest ``loaded_at``.

    NULL ``loaded_at`` counts as oldest; ties go to the greatest ``line_id``.
    ``max_by`` over a (load time, line id) key is a mergeable aggregate, so
    versions are reduced map-side and no movie's versions are collected.
    """
    order = F.struct(
        F.coalesce(F.unix_micros("loaded_at"), F.lit(-(2 ** 63)).cast("bigint")).alias("t"),
        F.col("line_id").alias("id"),
    )
    value = F.struct("line_id", "loaded_at", *MOVIE_COLUMNS[1:])
    latest = movies.groupBy("movie_id").agg(F.max_by(value, order).alias("v"))
    return latest.select("movie_id", "v.line_id", "v.loaded_at", *[f"v.{c}" for c in MOVIE_COLUMNS[1:]])


def runtime_by_country_latest(latest: DataFrame) -> DataFrame:
    """``country, total_runtime, movies`` over the latest version of each movie."""
    rows = movie_countries(latest.select("runtime_min", "countries"))
    return rows.groupBy("country").agg(
        F.sum("runtime_min").cast("bigint").alias("total_runtime"),
        F.count(F.lit(1)).alias("movies"),
    )


def country_runtime_stats(movies: DataFrame) -> DataFrame:
    """Per country: entries, total, mean, shortest and longest runtime."""
    rows = movie_countries(movies.select("runtime_min", "countries"))
    agg = rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("movies"),
        F.sum("runtime_min").cast("bigint").alias("total_runtime"),
        F.min("runtime_min").alias("min_runtime"),
        F.max("runtime_min").alias("max_runtime"),
    )
    return agg.select("country", "movies", "total_runtime",
                      (F.col("total_runtime") / F.col("movies")).alias("mean_runtime"),
                      "min_runtime", "max_runtime")


def genre_rating_stats(movies: DataFrame, rating: float = 8.0) -> DataFrame:
    """Per genre: rated entries, mean rating, entries rated above ``rating``.

    Only entries with a rating that is neither NULL nor NaN count.
    """
    bound = check_number(rating, "rating")
    rows = movie_genres(movies.select("year", "genres", "rating"))
    rated = rows.where(F.col("rating").isNotNull() & ~F.isnan("rating"))
    return rated.groupBy("genre").agg(
        F.count(F.lit(1)).alias("rated"),
        F.avg("rating").alias("mean_rating"),
        F.sum((F.col("rating") > F.lit(bound)).cast("long")).alias("above_8"),
    )


def top_genres_by_year(movies: DataFrame, rating: float = 8.0, k: int = 3) -> DataFrame:
    """``year, rank, genre, n``: the ``k`` genres with most entries above ``rating`` per year."""
    rated = movies_rated_above(movies.select("year", "genres", "rating"), rating)
    counts = movie_genres(rated).groupBy("year", "genre").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k_per_group(counts, ["year"], [F.col("n").desc(), F.col("genre").asc()], k)
    return ranked.select("year", F.col("rank").cast("int").alias("rank"), "genre", "n")


def runtime_quantiles_by_country(movies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``country, movies, p50, p90`` from a bounded-size quantile sketch per country.

    The rank error of each value is at most ``movies / accuracy``; each value
    is a runtime that occurs for the country.
    """
    rows = movie_countries(movies.select("runtime_min", "countries"))
    agg = rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("movies"),
        F.percentile_approx("runtime_min", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select("country", "movies", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def duplicate_ids(movies: DataFrame) -> DataFrame:
    """Movie ids found on two or more distinct delivered lines.

    Input needs ``line_id, movie_id, line, file_name, loaded_at``.  Copies of
    a line (same ``line_id``) count once.
    """
    # copies of a line are equal in every column: a hash-aggregated distinct,
    # for which a digest stands for the text
    digest = F.unhex(F.sha2("line", 256)).alias("line")
    once = movies.select("line_id", "movie_id", digest, "file_name", "loaded_at").distinct()
    agg = once.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("line").alias("versions"),
        F.countDistinct("file_name").alias("files"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    return agg.where(F.col("lines") >= 2)


def country_name_variants(movies: DataFrame) -> DataFrame:
    """Country names that differ only in case or surrounding white space.

    Names are first reduced to one row per exact spelling, so the list
    gathered per group holds distinct spellings only, never entries.
    """
    rows = movie_countries(movies.select("runtime_min", "countries"))
    key = F.lower(F.regexp_replace("country", r"^[\x00-\x20\x85\p{Z}]+|[\x00-\x20\x85\p{Z}]+\z", ""))
    spellings = rows.groupBy(key.alias("name_key"), "country").agg(F.count(F.lit(1)).alias("entries"))
    groups = spellings.groupBy("name_key").agg(
        F.array_sort(F.collect_list("country")).alias("variants"),
        F.sum("entries").cast("bigint").alias("entries"),
        F.count(F.lit(1)).alias("spellings"),
    )
    return groups.where(F.col("spellings") >= 2).select("name_key", "variants", "entries")


def country_coproductions(movies: DataFrame) -> DataFrame:
    """``country_a, country_b, movies, total_runtime`` for each pair of countries listed together.

    Each movie with a valid runtime gives every unordered pair of different
    countries on its list once, with its full runtime; ``country_a`` comes
    first in byte order.
    """
    listed = movies.where(F.col("runtime_min").isNotNull()).select(
        "runtime_min", F.array_sort(F.array_distinct("countries")).alias("names"))
    pairs = F.flatten(F.transform("names", lambda a, i: F.transform(
        F.slice("names", i + 2, F.size("names")), lambda b: F.struct(a.alias("country_a"), b.alias("country_b")))))
    rows = listed.where(F.size("names") > 1).select("runtime_min", F.inline(pairs))
    return rows.groupBy("country_a", "country_b").agg(
        F.count(F.lit(1)).alias("movies"), F.sum("runtime_min").cast("bigint").alias("total_runtime"))
