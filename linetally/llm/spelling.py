"""Spelling variants: words one edit apart, each led to the form that it probably stands for.

Words are compared through grams of variable length.  A gram begins at every
character of a word and grows while it is still frequent among all words, so
that its list of words stays short.  After the end of the word it goes on from
the beginning.  One edit only changes the grams that cover
its place.  The largest number of grams over one character therefore tells how
many grams a near word can lack, and two near words share at least one of the
rarest ones beyond that number, at most one place apart.  Only the lists of
those grams are joined, and each pair found is verified.

Longer words can do with longer grams.  Words are therefore compared by length:
those of n characters meet each other and those of n + 1.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.storage import saved
from linetally.llm.text import lower_ascii

LETTERS = r"[A-Za-zÀ-ÿ]+"
_SHORTEST, _LONGEST = 2, 8
# a gram is frequent if it has more than one in so many of all places, so each length has fewer frequent grams than this
_FREQUENT = 400_000
_END = "\n"


def letter_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` other than the text, and ``word``: one row per run of letters, A-Z in lower case.

    A null or empty text has no rows.
    """
    keep = [F.col(name) for name in docs.columns if name.lower() not in (text_col.lower(), "word")]
    return docs.select(*keep, F.explode(F.regexp_extract_all(lower_ascii(F.col(text_col)), F.lit(LETTERS), F.lit(0))).alias("word"))


def _frequent_grams(counts: DataFrame) -> dict[str, int]:
    """Number of places of each frequent gram."""
    places = counts.agg(F.sum(F.length("word"))).head()[0] or 0
    ring = F.concat("word", F.lit(_END), "word")
    starts = F.sequence(F.lit(1), F.length("word") + 1)

    def of_length(size: int) -> Column:
        return F.transform(starts, lambda at: F.substring(ring, at, F.lit(size)))

    grams = F.flatten(F.array(*map(of_length, range(_SHORTEST, _LONGEST + 1))))
    # the number of rows is bounded by the definition of a frequent gram
    found = counts.select(F.explode(grams).alias("gram")).groupBy("gram").count().where(F.col("count") > places // _FREQUENT)
    return {row["gram"]: row["count"] for row in found.collect()}


def _rarest_grams(word: str, frequent: dict[str, int], longest: int) -> list[tuple[str, int]]:
    """The rarest grams of ``word`` and their places, one more than a single edit can change."""
    ring, n = word + _END + word, len(word) + 1
    grams, covered = [], [0] * n
    for start in range(n):
        stop = start + _SHORTEST
        while stop < start + longest and ring[start:stop] in frequent:
            stop += 1
        gram = ring[start:stop]
        grams.append((frequent.get(gram, 0), gram, start))
        for at in range(start, stop):
            covered[at % n] += 1
    return [(gram, start) for _, gram, start in sorted(grams)[:max(covered) + 1]]


def near_words(counts: DataFrame, shortest_word: int) -> DataFrame:
    """``word, near, near_n``: each ordered pair of words of ``counts`` (word, n) that are one edit apart.

    An edit inserts, deletes or replaces one character.  All words must have
    ``shortest_word`` characters, at least 4.
    """
    if shortest_word < _SHORTEST + 2:
        raise ValueError(f"words need at least {_SHORTEST + 2} characters, got {shortest_word!r}")
    frequent = _frequent_grams(counts)
    kind = pa.list_(pa.struct([("size", pa.int32()), ("gram", pa.string()), ("at", pa.int32())]))

    @F.arrow_udf("array<struct<size:int,gram:string,at:int>>")
    def rarest(words: pa.Array) -> pa.Array:
        # a gram does not reach around a word, so that every word has one that an edit leaves
        return pa.array([[{"size": size, "gram": gram, "at": at} for size in (len(word) - 1, len(word))
                          for gram, at in _rarest_grams(word, frequent, min(_LONGEST, size))]
                         for word in words.to_pylist()], kind)

    index = saved(counts.select("word", "n", F.inline(rarest("word"))), "spelling-grams")
    # each pair meets from its shorter word, or from the smaller of two equally long ones
    one = index.where(F.length("word") == F.col("size")).select("size", "gram", F.col("at").alias("at_a"), F.col("word").alias("a"),
                                                                F.col("n").alias("n_a"))
    other = index.select("size", "gram", F.col("at").alias("at_b"), F.col("word").alias("b"), F.col("n").alias("n_b"))
    beside = F.abs(F.col("at_a") - F.col("at_b")) <= 1
    ordered = (F.length("b") > F.col("size")) | (F.col("a") < F.col("b"))
    pairs = one.join(other, ["size", "gram"]).where(beside & ordered).where(F.levenshtein("a", "b", 1) == 1).select(
        "a", "n_a", "b", "n_b").distinct()
    return pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the steps of ``forms`` (word, form) lead from each word.

    Each round doubles the steps taken.  Every step leads to a more frequent
    word, so they end.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.toDF("root", "next")
        stepped = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"),
                        "spelling-roots")
        if stepped.where(F.col("next").isNotNull()).isEmpty():
            return roots
        roots = stepped.drop("next")


def spelling_variants(words: DataFrame, shortest_word: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of the words of ``words``, which has a row for each occurrence.

    Words of at least ``shortest_word`` characters and ``least_count``
    occurrences (n) take part; null ones do not.  ``n_near`` counts the other words one edit away.
    The most frequent of them, or the first in code-point order of several, is
    the ``form`` if it occurs at least ``ratio`` times as often as the word
    (``form_n``), else the form is null.  ``root`` is reached from the word by
    going from form to form.
    """
    if ratio < 2:
        raise ValueError(f"ratio must be at least 2, got {ratio!r}")
    counts = saved(words.where(F.length("word") >= shortest_word).groupBy("word").agg(F.count("*").alias("n"))
                   .where(F.col("n") >= least_count), "spelling-words")
    near = near_words(counts, shortest_word).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    found = saved(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n")),
        "spelling-forms")
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
