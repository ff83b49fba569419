"""Numeronym analysis of a text corpus.

A numeronym abbreviates a word by its first letter, the number of letters
in between and its last letter ('internationalization' -> 'i18n').  Words
come from ``functions.words``; words shorter than three characters have
no numeronym.

All counts are built as explode -> partial aggregate -> shuffle -> final
aggregate, so a few very frequent numeronyms ('t1e') are combined on the
map side and never overload one reducer.  Thresholds such as ``min_count``
apply once, to the final totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.words import numeronym, raw_word_array
from linetally.operators.common import check_positive_int, top_k_per_group


def word_tokens(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence: the ``keep`` columns plus ``word``.

    Blank lines give no rows; words of every length are kept.
    """
    words = df.select(*keep, F.explode(raw_word_array(F.col(col))).alias("word"))
    return words.where(F.col("word") != "")


def numeronyms(words: DataFrame, col: str = "word") -> DataFrame:
    """Keep words of three or more characters and add their ``numeronym``."""
    return words.where(F.length(col) >= 3).withColumn("numeronym", numeronym(F.col(col)))


def numeronym_occurrences(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per occurrence of a word of length >= 3: ``keep`` columns, word, numeronym."""
    words = df.select(*keep, F.explode(raw_word_array(F.col(col))).alias("word"))
    return numeronyms(words)


def numeronym_counts(df: DataFrame, col: str = "line", min_count: int = 10) -> DataFrame:
    """``numeronym, n`` for numeronyms seen at least ``min_count`` times in total."""
    check_positive_int(min_count, "min_count")
    counts = (numeronym_occurrences(df, col)
              .groupBy("numeronym").agg(F.count(F.lit(1)).alias("n")))
    return counts.where(F.col("n") >= min_count)


def word_counts(df: DataFrame, col: str = "line") -> DataFrame:
    """``word, numeronym, n``: every distinct word of length >= 3 with its occurrences."""
    counts = numeronym_occurrences(df, col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("word", numeronym(F.col("word")).alias("numeronym"), "n")


def numeronym_ambiguity(df: DataFrame, col: str = "line") -> DataFrame:
    """Per numeronym: distinct words sharing it, total occurrences and its top word.

    The top word is the most frequent one, ties going to the smallest word in
    byte order; it is found with ``min`` over ``(-count, word)``, a mergeable
    aggregate, so no group is ever collected.
    """
    words = word_counts(df, col)
    agg = words.groupBy("numeronym").agg(
        F.count(F.lit(1)).alias("n_words"),
        F.sum("n").alias("n"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("word").alias("word"))).alias("top"),
    )
    return agg.select(
        "numeronym", "n_words", "n",
        F.col("top.word").alias("top_word"),
        (-F.col("top.neg_n")).alias("top_n"),
    )


def numeronym_counts_by_book(df: DataFrame, col: str = "line", min_count: int = 1) -> DataFrame:
    """``book_id, numeronym, n`` with at least ``min_count`` occurrences in that book."""
    check_positive_int(min_count, "min_count")
    counts = (numeronym_occurrences(df, col, keep=("book_id",))
              .groupBy("book_id", "numeronym").agg(F.count(F.lit(1)).alias("n")))
    return counts.where(F.col("n") >= min_count)


def top_numeronyms_per_book(df: DataFrame, col: str = "line", k: int = 5) -> DataFrame:
    """``book_id, rank, numeronym, n``: each book's ``k`` most frequent numeronyms.

    Ranked by count descending, ties by numeronym ascending.
    """
    counts = numeronym_counts_by_book(df, col, min_count=1)
    ranked = top_k_per_group(counts, ["book_id"], [F.col("n").desc(), F.col("numeronym").asc()], k)
    return ranked.select("book_id", F.col("rank").cast("int").alias("rank"), "numeronym", "n")


def book_text_stats(df: DataFrame, col: str = "line") -> DataFrame:
    """Per book: lines, blank lines, words, long words, distinct numeronyms, longest line.

    One scan: each line contributes a statistics row (numeronym NULL) and one
    row per long word.  The first aggregation by (book, numeronym) collapses
    repeated numeronyms on the map side; the second counts them per book.
    """
    line = F.col(col)
    # line statistics are computed before the explode, once per line
    found = df.select("book_id", F.length(line).alias("chars"),
                      F.filter(raw_word_array(line), lambda word: word != "").alias("found"))
    stats = found.select(
        "book_id", "chars",
        F.size("found").cast("bigint").alias("words"),
        F.size(F.filter("found", lambda word: F.length(word) >= 3)).cast("bigint").alias("long_words"),
        F.concat(F.array(F.lit(None).cast("string")), F.col("found")).alias("items"),
    )
    per_line = stats.select(
        "book_id", "chars", "words", "long_words",
        # the items array is never empty; the outer form keeps Spark from
        # inferring a size filter that would repeat the split below the scan
        F.posexplode_outer("items").alias("pos", "word"),
    )
    is_stats = F.col("pos") == 0
    rows = per_line.where(is_stats | (F.length("word") >= 3)).select(
        "book_id",
        F.when(~is_stats, numeronym(F.col("word"))).alias("numeronym"),
        F.when(is_stats, F.lit(1)).alias("lines"),
        F.when(is_stats, (F.col("words") == 0).cast("int")).alias("blank"),
        F.when(is_stats, F.col("words")).alias("words"),
        F.when(is_stats, F.col("long_words")).alias("long_words"),
        F.when(is_stats, F.col("chars")).alias("chars"),
    )
    by_numeronym = rows.groupBy("book_id", "numeronym").agg(
        F.sum("lines").alias("lines"), F.sum("blank").alias("blank"),
        F.sum("words").alias("words"), F.sum("long_words").alias("long_words"),
        F.max("chars").alias("chars"),
    )
    return by_numeronym.groupBy("book_id").agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("blank"), F.lit(0)).cast("bigint").alias("blank_lines"),
        F.coalesce(F.sum("words"), F.lit(0)).cast("bigint").alias("words"),
        F.coalesce(F.sum("long_words"), F.lit(0)).cast("bigint").alias("long_words"),
        F.count("numeronym").alias("distinct_numeronyms"),
        F.max("chars").cast("int").alias("max_line_chars"),
    )


def numeronym_length_profile(df: DataFrame, col: str = "line") -> DataFrame:
    """Per inner length (word length - 2): occurrences, distinct words, distinct numeronyms."""
    words = word_counts(df, col).withColumn("inner_length", (F.length("word") - 2).cast("int"))
    return words.groupBy("inner_length").agg(
        F.sum("n").cast("bigint").alias("words"),
        F.count(F.lit(1)).alias("distinct_words"),
        F.countDistinct("numeronym").alias("distinct_numeronyms"),
    )


def approx_distinct_numeronyms_by_book(df: DataFrame, col: str = "line") -> DataFrame:
    """Per book: HyperLogLog estimates of distinct numeronyms and distinct long words.

    Each book keeps two fixed-size sketches (4,096 registers each, all but
    exact below a few hundred values) that merge across partitions, whatever the size of the book.
    """
    occ = numeronym_occurrences(df, col, keep=("book_id",))
    return occ.groupBy("book_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("numeronym", F.lit(12))).alias("est_numeronyms"),
        F.hll_sketch_estimate(F.hll_sketch_agg("word", F.lit(12))).alias("est_words"),
    )


def frequent_numeronyms(df: DataFrame, col: str = "line", support: float = 0.001) -> DataFrame:
    """``numeronym, est_n`` for every numeronym with at least ``support`` of all occurrences.

    Counts are exact (so ``est_n`` is the true count): the numeronym key space
    is small, and partial aggregation keeps the shuffle to one row per
    numeronym and map task.  The total is a scalar subquery on the same counts.
    """
    if not 0.0 < support <= 1.0:
        raise ValueError(f"support must lie in (0, 1], got {support!r}")
    counts = numeronym_occurrences(df, col).groupBy("numeronym").agg(F.count(F.lit(1)).alias("est_n"))
    total = counts.agg(F.sum("est_n")).scalar()
    return counts.where(F.col("est_n") >= total * F.lit(support))
