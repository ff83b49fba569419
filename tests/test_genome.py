"""DNA sequence operators: hand-made lines, brute-force counts, SQL comparison."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from linetally.operators import sequences as seq
from linetally.plans import genome
from linetally.plans.sql import load
from tests.compare import assert_rows, assert_same_as_sql

# made-up sequence lines for the tests
LINES = ["ACGTA", "AAA", "C", "", "ac"]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame([(i, "s1" if i < 2 else "s2", x) for i, x in enumerate(LINES)],
                                 "line_id long, sample string, line string")


def brute(lines, ks):
    out = Counter()
    for line in lines:
        for k in ks:
            for i in range(len(line) - k + 1):
                out[line[i:i + k]] += 1
    return out


def test_counts_match_fixture(lines):
    assert_rows(seq.kmer_counts(lines), list(brute(LINES, (2, 3, 4)).items()))
    got = {r.kmer for r in seq.kmer_counts(lines).collect()}
    assert "TAA" not in got and {"AA", "ACGT", "CGTA", "ac"} <= got


def test_code_points_not_surrogates(spark):
    # made-up line with an emoji (a surrogate pair in UTF-16)
    df = spark.createDataFrame([("AC\U0001F600GT",)], "line string")
    assert_rows(seq.kmer_counts(df, ks=(2,)), [("AC", 1), ("C\U0001F600", 1), ("\U0001F600G", 1), ("GT", 1)])


def test_long_line_is_linear(spark):
    import time
    line = "ACGT" * 15000
    df = spark.createDataFrame([(line,)], "line string")
    start = time.time()
    total = seq.kmer_counts(df, ks=(8,)).agg(F.sum("n")).first()[0]
    assert total == len(line) - 7
    assert time.time() - start < 60


def test_by_k_shares_sum_to_one(lines):
    sums = seq.kmer_counts_by_k(lines).groupBy("k").agg(F.sum("share").alias("s")).collect()
    assert {r.k for r in sums} == {2, 3, 4}
    assert all(abs(r.s - 1.0) < 1e-12 for r in sums)


def test_by_sample_sums_to_total(lines):
    by_sample = seq.kmer_counts_by_sample(lines).groupBy("kmer").agg(F.sum("n").alias("n"))
    assert_rows(by_sample, list(brute(LINES, (2, 3, 4)).items()))


def test_missing_kmers(spark):
    df = spark.createDataFrame([("ACGT",), ("acgt",)], "line string")
    got = {(r.k, r.kmer) for r in seq.missing_kmers(df).collect()}
    assert len(got) == 16 + 64 + 256 - 3 - 2 - 1
    assert (2, "AC") not in got and (4, "ACGT") not in got and (2, "AA") in got


def test_line_check_kinds(spark):
    rows = ["", ">chr1 header", "ACGTacgt", "ACGTNNNN", "ACGTRYK", "ACGT\r", "ACGT"]
    df = spark.createDataFrame([(i, "s", x) for i, x in enumerate(rows)], "line_id long, sample string, line string")
    assert_rows(seq.sequence_line_check(df),
                [(0, "s", "empty", 0), (1, "s", "header", 12), (2, "s", "masked", 4),
                 (3, "s", "gap", 4), (4, "s", "ambiguous", 3), (5, "s", "other", 1)])


def test_base_composition(spark):
    rows = [("s", ">hdr"), ("s", "AaCcGgTtNn-\r"), ("t", "NNN")]
    df = spark.createDataFrame(rows, "sample string, line string")
    assert_rows(seq.base_composition(df), [("s", 2, 2, 2, 2, 2, 2, 0.5), ("t", 0, 0, 0, 0, 3, 0, None)])


def test_acgt_counts_clean(spark):
    df = spark.createDataFrame([(">ACGT",), ("acgNT\r",), ("AC",)], "line string")
    assert_rows(seq.acgt_kmer_counts(df), [("AC", 2), ("CG", 1), ("ACG", 1)])


def test_job_matches_sql(spark, sf001):
    assert_same_as_sql(genome.dna_kmer_count_job(spark, sf001), sf001, load("dna_kmer_count_job"))


def test_distinct_lines_never_exceed(spark, sf001):
    full = {r.kmer: r.n for r in genome.dna_kmer_count_job(spark, sf001).collect()}
    for r in genome.kmer_counts_distinct_lines(spark, sf001).collect():
        assert r.n <= full[r.kmer]


def test_per_k_totals_law(spark, sf001):
    lengths = [len(r.line) for r in spark.read.parquet(f"{sf001}/genome_lines.parquet").select("line").collect()]
    got = genome.dna_kmer_count_job(spark, sf001).groupBy(F.length("kmer").alias("k")).agg(F.sum("n").alias("n"))
    assert {r.k: r.n for r in got.collect()} == {k: sum(max(0, n - k + 1) for n in lengths) for k in (2, 3, 4)}


def _clean_21mers(spark, root):
    import re
    out = {}
    for r in spark.read.parquet(f"{root}/genome_lines.parquet").select("sample", "line").collect():
        if r.line.startswith(">"):
            continue
        s = r.line.upper()
        if s.endswith("\r"):
            s = s[:-1]
        c = out.setdefault(r.sample, Counter())
        for i in range(len(s) - 20):
            w = s[i:i + 21]
            if re.fullmatch("[ACGT]{21}", w):
                c[w] += 1
    return out


def test_approx_distinct_21mers(spark, sf001):
    exact = _clean_21mers(spark, sf001)
    got = {r.sample: r.est_distinct for r in genome.approx_distinct_kmers_by_sample(spark, sf001).collect()}
    assert set(got) == {s for s, c in exact.items() if c}
    for sample, est in got.items():
        true = len(exact[sample])
        assert abs(est - true) <= (2 if true < 100 else 0.15 * true)


def test_frequent_21mers_bounds(spark, sf001):
    counts = Counter()
    for c in _clean_21mers(spark, sf001).values():
        counts.update(c)
    total, s = sum(counts.values()), 0.0001
    got = {r.kmer: r.est_n for r in genome.approx_frequent_21mers(spark, sf001).collect()}
    assert {k for k, v in counts.items() if v >= s * total} <= set(got)
    for k, est in got.items():
        assert counts[k] >= s * total / 2 and counts[k] <= est <= counts[k] + s * total / 2


def test_frequent_items_exact_on_skewed_input(spark):
    from linetally.operators.frequent import frequent_items
    # one hot item holding a third of all rows, a few warm ones and many rare ones
    rows = [("hot",)] * 3000 + [(f"warm{i}",) for i in range(5) for _ in range(50)] + [(f"r{i}",) for i in range(5800)]
    df = spark.createDataFrame(rows, "item string").repartition(4)
    got = {r.item: r.est_n for r in frequent_items(df, "item", 0.005).collect()}
    assert got == {"hot": 3000, **{f"warm{i}": 50 for i in range(5)}}


def test_canonical_kmers(spark):
    df = spark.createDataFrame([("ACGTT",), ("aacg\r",), (">AAAA",)], "line string")

    def rc(x):
        return x[::-1].translate(str.maketrans("ACGT", "TGCA"))
    want = Counter()
    for s in ("ACGTT", "AACG"):
        for k in (2, 3, 4):
            for i in range(len(s) - k + 1):
                w = s[i:i + k]
                want[min(w, rc(w))] += 1
    assert_rows(seq.canonical_kmer_counts(df), list(want.items()))


def test_acgt_by_sample_sums_to_acgt_counts(spark, sf001):
    by_sample = genome.kmer_counts_by_sample_acgt(spark, sf001).groupBy("kmer").agg(F.sum("n").alias("n"))
    assert_rows(by_sample, [tuple(r) for r in genome.kmer_counts_acgt(spark, sf001).collect()])
