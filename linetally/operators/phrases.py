"""Words in context: fixed phrases of a corpus and the words that mark each book.

Words are those of ``functions.words``.  Everything starts from one count per
pair or per (book, word), combined before the shuffle; the figures that the
scores need are sums over those counts, which are stored, so the text is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.words import raw_word_array
from linetally.operators.common import check_positive_int, join_spread, top_k_per_group
from linetally.operators.numeronyms import numeronym_occurrences
from linetally.session import ensure_dataframe_checkpoint_dir


def word_pairs(df: DataFrame, col: str = "line") -> DataFrame:
    """``first_word, second_word``: each word of a line with the next one."""
    words = df.select(F.filter(raw_word_array(F.col(col)), lambda word: word != "").alias("words"))
    # the slice begins with the second word, so position i of it follows word i of the line
    pairs = F.transform(F.slice("words", 2, F.size("words")), lambda word, i: F.struct(
        F.get("words", i).alias("first_word"), word.alias("second_word")))
    return words.where(F.size("words") > 1).select(F.inline(pairs))


def collocations(df: DataFrame, col: str = "line", min_count: int = 10) -> DataFrame:
    """``first_word, second_word, n, lift`` for pairs seen at least ``min_count`` times.

    ``lift`` is the number of occurrences over the number expected if first and
    second words were drawn independently.  Rare pairs have no row but count
    in the expectation.
    """
    check_positive_int(min_count, "min_count")
    ensure_dataframe_checkpoint_dir(df.sparkSession)
    # most of the shuffle is rare pairs, and one text takes less room there than two; no word holds a space
    pairs = word_pairs(df, col).select(F.concat("first_word", F.lit(" "), "second_word").alias("pair"))
    counts = pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("n")).checkpoint().select(
        F.substring_index("pair", " ", 1).alias("first_word"), F.substring_index("pair", " ", -1).alias("second_word"), "n")
    # a frequent pair has frequent words, so the sums of others need not reach the joins
    firsts = counts.groupBy("first_word").agg(F.sum("n").alias("n_first")).where(F.col("n_first") >= min_count)
    seconds = counts.groupBy("second_word").agg(F.sum("n").alias("n_second")).where(F.col("n_second") >= min_count)
    frequent = join_spread(counts.where(F.col("n") >= min_count), firsts, ["first_word"], "second_word")
    frequent = join_spread(frequent, seconds, ["second_word"], "first_word")
    total = counts.agg(F.sum("n")).scalar().cast("double")
    return frequent.select("first_word", "second_word", "n",
                           (F.col("n") * total / (F.col("n_first").cast("double") * F.col("n_second"))).alias("lift"))


def book_keywords(df: DataFrame, col: str = "line", k: int = 10) -> DataFrame:
    """``book_id, word, n, score, rank``: the ``k`` words that most set each book apart.

    The score is the word's occurrences in the book times the logarithm of all
    books over the books that have the word.  A word of every book is no
    keyword.  Only words of three or more letters count; ties rank by word.
    """
    ensure_dataframe_checkpoint_dir(df.sparkSession)
    counts = numeronym_occurrences(df, col, keep=("book_id",)).groupBy("book_id", "word").agg(
        F.count(F.lit(1)).alias("n")).checkpoint()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("books"))
    books = counts.agg(F.count_distinct("book_id")).scalar()
    scored = join_spread(counts, spread, ["word"], "book_id").where(F.col("books") < books).select(
        "book_id", "word", "n", (F.col("n") * F.log(books / F.col("books"))).alias("score"))
    ranked = top_k_per_group(scored, ["book_id"], [F.col("score").desc(), F.col("word").asc()], k)
    return ranked.withColumn("rank", F.col("rank").cast("int"))
