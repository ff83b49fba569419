"""Queries over the text corpus table ``book_lines`` and the landed files of ``raw_text_files``.

Columns used: ``line_id`` (delivered line, copies share it), ``book_id``,
``line``.  Every row counts, a repeated row again, unless the query says
it counts each delivered line once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linetally.operators import numeronyms as nym
from linetally.operators import phrases
from linetally.operators.common import once_per_line
from linetally.sources.tables import BOOK_LINES, RAW_TEXT_FILES, read_columns
from linetally.sources.text_files import file_lines
from linetally.sources.writers import write_kv, write_table


def _lines(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return read_columns(spark, root, BOOK_LINES, *cols)


def numeronym_count_job(spark: SparkSession, root: str, min_count: int = 10,
                        output: str | None = None) -> DataFrame:
    """Numeronyms of all corpus words seen at least ``min_count`` times.

    With ``output``, also replaces that folder with sorted
    ``numeronym<TAB>count`` lines.
    """
    result = nym.numeronym_counts(_lines(spark, root, "line"), "line", min_count)
    if output:
        write_kv(result, output, "numeronym", "n")
    return result


def word_tokens(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, book_id, word``: one row per word occurrence."""
    return nym.word_tokens(_lines(spark, root, "line_id", "book_id", "line"), keep=("line_id", "book_id"))


def word_numeronyms(spark: SparkSession, root: str) -> DataFrame:
    """``word, numeronym, n`` for every distinct word of three or more letters."""
    return nym.word_counts(_lines(spark, root, "line"))


def numeronym_ambiguity(spark: SparkSession, root: str) -> DataFrame:
    """How many words share each numeronym, and which of them is most frequent."""
    return nym.numeronym_ambiguity(_lines(spark, root, "line"))


def numeronym_counts_by_book(spark: SparkSession, root: str, min_count: int = 1) -> DataFrame:
    """``book_id, numeronym, n`` per book."""
    return nym.numeronym_counts_by_book(_lines(spark, root, "book_id", "line"), min_count=min_count)


def top_numeronyms_per_book(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """``book_id, rank, numeronym, n``: the ``k`` most frequent numeronyms of each book."""
    return nym.top_numeronyms_per_book(_lines(spark, root, "book_id", "line"), k=k)


def book_text_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-book lines, blank lines, words, long words, distinct numeronyms, longest line."""
    return nym.book_text_stats(_lines(spark, root, "book_id", "line"))


def numeronym_counts_distinct_lines(spark: SparkSession, root: str, min_count: int = 10) -> DataFrame:
    """Numeronym counts with each delivered line (``line_id``) counted once."""
    lines = once_per_line(_lines(spark, root, "line_id", "line"))
    return nym.numeronym_counts(lines, "line", min_count)


def numeronym_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Word occurrences, distinct words and distinct numeronyms per inner length."""
    return nym.numeronym_length_profile(_lines(spark, root, "line"))


def approx_distinct_numeronyms_by_book(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct numeronyms and distinct long words per book."""
    return nym.approx_distinct_numeronyms_by_book(_lines(spark, root, "book_id", "line"))


def approx_top_numeronyms(spark: SparkSession, root: str, support: float = 0.001) -> DataFrame:
    """Numeronyms holding at least ``support`` of all occurrences, with their counts."""
    return nym.frequent_numeronyms(_lines(spark, root, "line"), support=support)


def word_collocations(spark: SparkSession, root: str, min_count: int = 10) -> DataFrame:
    """Pairs of neighbouring words and how much more often than by chance they meet."""
    return phrases.collocations(_lines(spark, root, "line"), min_count=min_count)


def book_keywords(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` words that most set each book apart from the others."""
    return phrases.book_keywords(_lines(spark, root, "book_id", "line"), k=k)


def text_file_load(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Lines of all landed text files; with ``output``, also replaces that parquet table."""
    lines = file_lines(read_columns(spark, root, RAW_TEXT_FILES, "file_id", "file_name", "content"))
    if output:
        write_table(lines, output)
    return lines


def numeronym_counts_text_files(spark: SparkSession, root: str, min_count: int = 10,
                                output: str | None = None) -> DataFrame:
    """Numeronyms of all landed text files; with ``output``, also sorted ``numeronym<TAB>count`` lines."""
    lines = file_lines(read_columns(spark, root, RAW_TEXT_FILES, "content"), keep=())
    result = nym.numeronym_counts(lines, "line", min_count)
    if output:
        write_kv(result, output, "numeronym", "n")
    return result
