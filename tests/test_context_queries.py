"""Phrases, keywords, joint productions, records, triangles and landed files on hand-made rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from linetally.operators import movies, phrases, sequences, triangles
from linetally.plans import corpus
from linetally.sources.text_files import file_lines
from tests.compare import assert_rows


def test_collocations(spark):
    lines = spark.createDataFrame([("New York, new york",), ("old york",), ("single",), ("",)], "line string")
    assert_rows(phrases.collocations(lines, min_count=2), [("new", "york", 2, 2 * 4 / (2 * 3))])
    with pytest.raises(ValueError):
        phrases.collocations(lines, min_count=0)


def test_collocations_of_odd_lines(spark):
    """Null and repeated lines, a word paired with itself, and a vertical tab, which belongs to its word."""
    lines = spark.createDataFrame([("a a  a",), ("a\x0bb \x0b",), ("A\x0bB \x0b rare",), (None,), (" \t",), ("a a  a",), ("rare a",)], "line string")
    found = phrases.collocations(lines, min_count=2)
    assert_rows(found, [("a", "a", 4, 4 * 8 / (4 * 5)), ("a\x0bb", "\x0b", 2, 2 * 8 / (2 * 2))])
    # sums of words too rare for a frequent pair are dropped before they are joined
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"n_first#\d+L >= 2", plan) and re.search(r"n_second#\d+L >= 2", plan)
    assert phrases.collocations(lines.limit(0)).count() == 0


def test_keywords_leave_out_words_of_every_book(spark):
    rows = [(1, "whale whale sea of"), (2, "sea garden"), (3, "sea"), (4, "")]
    found = phrases.book_keywords(spark.createDataFrame(rows, "book_id bigint, line string"))
    assert_rows(found, [(1, "whale", 2, 2 * math.log(3), 1), (2, "garden", 1, math.log(3), 1)])


def test_coproductions_ignore_order_and_repeats(spark):
    rows = [(100, ["USA", "UK"]), (50, ["UK", "USA", "UK"]), (None, ["UK", "USA"]), (70, ["UK"]), (10, []), (5, ["C", "A", "B"])]
    table = spark.createDataFrame(rows, "runtime_min bigint, countries array<string>")
    assert_rows(movies.country_coproductions(table),
                [("UK", "USA", 2, 150), ("A", "B", 1, 5), ("A", "C", 1, 5), ("B", "C", 1, 5)])


def test_spectrum_counts_both_strands(spark):
    lines = spark.createDataFrame([(">AAAC",), ("AAAC",), ("gttt",), ("NAAA",)], "line string")
    # AAA (with TTT) three times, AAC (with GTT) twice
    assert_rows(sequences.kmer_spectrum(lines, k=3), [(3, 1), (2, 1)])
    with pytest.raises(ValueError):
        sequences.kmer_spectrum(lines, k=4)


@pytest.mark.parametrize("k", [1, 3, 5, 21, 31, 33])
def test_spectrum_is_that_of_the_kmers_as_text(spark, k):
    rng = random.Random(k)
    repeat = "".join(rng.choices("ACGT", k=50))
    rows = ["".join(rng.choices("ACGTacgtN", [9] * 8 + [1], k=rng.choice([0, 1, k, 90]))) for _ in range(40)]
    rows += [repeat, repeat + "\r", repeat[::-1].translate(str.maketrans("ACGT", "TGCA")), "\u00e9" + repeat.lower(), ">" + repeat, None]
    lines = spark.createDataFrame([(row,) for row in rows], "line string")
    counts = Counter(r.n for r in sequences.canonical_kmer_counts(lines, ks=(k,)).collect())
    found = sequences.kmer_spectrum(lines, k=k)
    assert_rows(found, list(counts.items()))
    # text of k-mers is not moved
    assert ("regexp_extract_all" in found._jdf.queryExecution().toString()) == (k > 31)


@pytest.mark.parametrize("lines_per_block", [1, 3, 1000])
def test_records_do_not_depend_on_blocks(spark, lines_per_block):
    a = ["AC", "G\r", ">one\r", "AA", "", "cc", ">two", ">three", "T"]
    rows = [("a", i, i, line) for i, line in enumerate(a)] + [("a", 3, 3, "AA"), ("b", 0, 20, ">only")]
    table = spark.createDataFrame(rows, "sample string, line_no int, line_id bigint, line string")
    assert_rows(sequences.sequence_records(table, lines_per_block), [
        ("a", 0, None, "ACG"), ("a", 1, "one", "AAcc"), ("a", 2, "two", ""), ("a", 3, "three", "T"), ("b", 1, "only", "")])


def test_triangles_use_the_best_of_repeated_edges(spark):
    rows = [(1, 2, 0.5), (2, 1, 0.9), (2, 3, 1.0), (3, 1, 0.5), (3, 3, 1.0), (3, 4, 0.8), (4, 1, 0.4), (4, 2, 1.5),
            (4, 2, float("nan"))]
    table = spark.createDataFrame(rows, "src int, dst int, prob double")
    assert_rows(triangles.expected_triangles(table), [(v, 1, 0.45) for v in (1, 2, 3)])


def test_complete_graph_has_all_triangles(spark):
    rows = [(a, b, 1.0) for a in range(9) for b in range(a)]
    table = spark.createDataFrame(rows, "src int, dst int, prob double")
    assert_rows(triangles.expected_triangles(table), [(v, 28, 28.0) for v in range(9)])


def test_landed_files_keep_every_line(spark):
    # made-up files with mixed line ends, a byte-order mark and broken encoding
    files = [(1, b"\xef\xbb\xbfone\r\ntwo\rthree\n\nfive"), (2, b""), (3, b"\n"), (4, b"a\x0bb\xc2\x85c\n"),
             (5, b"x\xe2\x82y\xff\xef\xbb\xbf"), (6, b"\xed\xa0\x80")]
    table = spark.createDataFrame([(i, bytearray(c)) for i, c in files], "file_id bigint, content binary")
    expected = [(1, 1, "one"), (1, 2, "two"), (1, 3, "three"), (1, 4, ""), (1, 5, "five"), (3, 1, ""),
                (4, 1, "a\x0bb\x85c"), (5, 1, "x\ufffdy\ufffd\ufeff"), (6, 1, "\ufffd\ufffd\ufffd")]
    assert_rows(file_lines(table, keep=("file_id",)), expected)


def test_landed_files_give_the_lines_that_python_reads(spark, sf0001):
    expected = []
    for row in spark.read.parquet(f"{sf0001}/raw_text_files.parquet").collect():
        text = bytes(row.content).decode("utf-8", "replace").removeprefix("\ufeff")
        lines = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
        lines = lines[:-1] if lines[-1] == "" else lines
        expected += [(row.file_id, row.file_name, i + 1, line) for i, line in enumerate(lines)]
    assert_rows(corpus.text_file_load(spark, sf0001), expected)
    assert corpus.numeronym_counts_text_files(spark, sf0001).count() > 0
