"""Parsers against plain-Python statements of their rules on random strings."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from linetally.functions.csv import csv_fields, has_odd_quotes
from linetally.functions.words import raw_word_array
from linetally.operators import graph as g


def random_strings(alphabet, n, max_len, seed):
    rng = random.Random(seed)
    return [''.join(rng.choice(alphabet) for _ in range(rng.randrange(max_len + 1))) for _ in range(n)]


def test_csv_fields_match_the_lookahead_split(spark):
    lines = random_strings('ab,," " ', 400, 24, seed=3)
    rule = re.compile(r',(?=(?:[^"]*"[^"]*")*[^"]*$)')
    want = [[f for f in rule.split(s) if f != ""] for s in lines]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    rows = df.select("i", csv_fields(F.col("line")).alias("f"), has_odd_quotes(F.col("line")).alias("odd")).collect()
    for r in rows:
        fields = list(r.f)
        if r.odd and fields:
            fields[0] = fields[0][1:]
        assert fields == want[r.i], lines[r.i]


def _edge_reason(line):
    parts = re.split(r"[ \t\n\x0b\f\r]+", line)
    while parts and parts[-1] == "":
        parts.pop()
    if len(parts) < 3:
        return "too_few_fields"
    for name, p in (("bad_src", parts[0]), ("bad_dst", parts[1])):
        if not re.fullmatch(r"[+-]?[0-9]+", p) or not -2**31 <= int(p) < 2**31:
            return name
    if not re.fullmatch(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)", parts[2]):
        return "bad_prob"
    return None


def test_edge_reasons_match_the_rule(spark):
    pieces = ["1", "-2", "+3", "4294967296", "0.5", "5e-1", ".5", "NaN", "x", "", " ", "\t", "\x0b", "1.", "e"]
    rng = random.Random(5)
    lines = [''.join(rng.choice(pieces) + rng.choice([" ", "  ", "\t", ""]) for _ in range(rng.randrange(6)))
             for _ in range(400)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, line string")
    got = {r.line_id: r.reason for r in g.split_edge_lines(df).collect()}
    for i, line in enumerate(lines):
        assert got[i] == _edge_reason(line), repr(line)


def test_words_match_the_rule(spark):
    lines = random_strings("aZ'-é9 \t\x0b\n\rq", 300, 20, seed=9)
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: [w for w in r.w if w] for r in df.select("i", raw_word_array(F.col("line")).alias("w")).collect()}
    for i, s in enumerate(lines):
        cleaned = re.sub(r"[^a-zA-Z \t\n\x0b\f\r]", "", s).lower()
        assert got[i] == [w for w in re.split(r"[ \t\n\r\f]+", cleaned) if w], repr(s)
