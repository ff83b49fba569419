"""Numeronym operators on small hand-made corpora and against DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linetally.operators import numeronyms as nym
from linetally.plans import corpus
from linetally.plans.sql import load
from tests.compare import assert_rows, assert_same_as_sql

# made-up corpus lines for the tests
CORPUS = [
    "The cat, the CAT; the coat!",
    "don't well-known café",
    "a an 42 b2b",
    "",
    "internationalization",
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame([(i, 1 + i % 2, line) for i, line in enumerate(CORPUS)],
                                 "line_id long, book_id long, line string")


def test_min_count_one(lines):
    assert_rows(nym.numeronym_counts(lines, min_count=1),
                [("c1f", 1), ("c1t", 2), ("c2t", 1), ("d2t", 1), ("i18n", 1), ("t1e", 3), ("w7n", 1)])


def test_min_count_two_and_default(lines):
    assert_rows(nym.numeronym_counts(lines, min_count=2), [("c1t", 2), ("t1e", 3)])
    assert nym.numeronym_counts(lines).count() == 0


def test_vertical_tab_stays_inside_word(spark):
    df = spark.createDataFrame([("ab\x0bcd",)], "line string")
    assert_rows(nym.numeronym_counts(df, min_count=1), [("a3d", 1)])


def test_threshold_applies_to_total_across_partitions(spark):
    df = spark.createDataFrame([("the",)] * 12, "line string").repartition(2)
    assert_rows(nym.numeronym_counts(df, min_count=10), [("t1e", 12)])


@pytest.mark.parametrize("bad", [0, -1, 2.5, "10", True])
def test_min_count_is_checked(lines, bad):
    with pytest.raises(ValueError):
        nym.numeronym_counts(lines, min_count=bad)


def test_word_tokens_keep_ids(lines):
    got = nym.word_tokens(lines, keep=("line_id",))
    assert_rows(got.where(F.col("line_id") == 1), [(1, "dont"), (1, "wellknown"), (1, "caf")])
    assert got.where(F.col("line_id") == 3).count() == 0


def test_ambiguity_prefers_frequent_then_smallest_word(spark):
    df = spark.createDataFrame([("cat cut cut cot cot",)], "line string")
    assert_rows(nym.numeronym_ambiguity(df), [("c1t", 3, 5, "cot", 2)])


def test_book_stats(lines):
    assert_rows(nym.book_text_stats(lines),
                [(2, 2, 1, 3, 3, 3, 21), (1, 3, 0, 10, 7, 4, 27)])


def test_top_numeronyms_per_book(spark):
    text = "aaa bbb bbb ccc ccc ccc ddd eee fff ggg"
    df = spark.createDataFrame([(7, text)], "book_id long, line string")
    assert_rows(nym.top_numeronyms_per_book(df, k=3),
                [(7, 1, "c1c", 3), (7, 2, "b1b", 2), (7, 3, "a1a", 1)])


def test_length_profile(lines):
    assert_rows(nym.numeronym_length_profile(lines),
                [(1, 6, 3, 3), (2, 2, 2, 2), (7, 1, 1, 1), (18, 1, 1, 1)])


def test_job_matches_sql(spark, sf001):
    assert_same_as_sql(corpus.numeronym_count_job(spark, sf001), sf001, load("numeronym_count_job"))


def test_job_writes_sorted_lines(spark, sf0001, scratch):
    out = f"{scratch}/numeronyms"
    result = corpus.numeronym_count_job(spark, sf0001, min_count=3, output=out)
    corpus.numeronym_count_job(spark, sf0001, min_count=3, output=out)  # replaces, not appends
    lines = [r.value for r in spark.read.text(out).collect()]
    keys = [x.split("\t")[0] for x in lines]
    assert len(lines) == result.count()
    assert [k.encode() for k in keys] == sorted(k.encode() for k in keys)


def test_distinct_lines_never_exceed(spark, sf001):
    full = {r.numeronym: r.n for r in corpus.numeronym_count_job(spark, sf001, min_count=1).collect()}
    once = corpus.numeronym_counts_distinct_lines(spark, sf001, min_count=1).collect()
    assert once and all(r.n <= full[r.numeronym] for r in once)


def test_word_numeronyms_sum_to_counts(spark, sf001):
    by_word = corpus.word_numeronyms(spark, sf001).groupBy("numeronym").agg(F.sum("n").alias("n"))
    assert_rows(by_word, [tuple(r) for r in corpus.numeronym_count_job(spark, sf001, min_count=1).collect()])


def test_counts_by_book_sum_to_corpus(spark, sf001):
    by_book = corpus.numeronym_counts_by_book(spark, sf001).groupBy("numeronym").agg(F.sum("n").alias("n"))
    assert_rows(by_book, [tuple(r) for r in corpus.numeronym_count_job(spark, sf001, min_count=1).collect()])


def test_approx_distinct_within_tolerance(spark, sf001):
    exact = (nym.numeronym_occurrences(spark.read.parquet(f"{sf001}/book_lines.parquet"), keep=("book_id",))
             .groupBy("book_id").agg(F.countDistinct("numeronym").alias("a"), F.countDistinct("word").alias("b")))
    est = corpus.approx_distinct_numeronyms_by_book(spark, sf001)
    rows = exact.join(est, "book_id").collect()
    assert len(rows) == exact.count() == est.count()
    for r in rows:
        for true, guess in ((r.a, r.est_numeronyms), (r.b, r.est_words)):
            assert abs(guess - true) <= (2 if true < 100 else 0.15 * true)


def test_frequent_numeronyms_bounds(spark, sf001):
    counts = {r.numeronym: r.n for r in corpus.numeronym_count_job(spark, sf001, min_count=1).collect()}
    total = sum(counts.values())
    got = {r.numeronym: r.est_n for r in corpus.approx_top_numeronyms(spark, sf001).collect()}
    s = 0.001
    assert {k for k, v in counts.items() if v >= s * total} <= set(got)
    for k, est in got.items():
        assert counts[k] >= s * total / 2
        assert counts[k] <= est <= counts[k] + s * total / 2


def test_counts_add_up_to_long_words(spark, sf001):
    total = corpus.numeronym_count_job(spark, sf001, min_count=1).agg(F.sum("n")).first()[0]
    long_words = corpus.book_text_stats(spark, sf001).agg(F.sum("long_words")).first()[0]
    tokens = corpus.word_tokens(spark, sf001).where(F.length("word") >= 3).count()
    assert total == long_words == tokens


def test_small_distinct_counts_are_nearly_exact(spark):
    # made-up books of 90 words with different numeronyms
    books = spark.range(2000).selectExpr("id as book_id", "array_join(transform(sequence(0, 89), i -> concat("
        "char(97 + i % 26), repeat('b', 1 + cast(i / 26 as int)), 'x', char(97 + cast((id + i) % 26 as int)))), ' ') as line")
    exact = {r.book_id: len({w for w in r.line.split()}) for r in books.collect()}
    found = nym.approx_distinct_numeronyms_by_book(books).collect()
    assert len(found) == 2000 and all(abs(r.est_words - exact[r.book_id]) <= 2 for r in found)
