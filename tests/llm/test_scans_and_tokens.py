"""Secrets, token ids, languages and quality on small made-up rows."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece as library
from pyspark.sql import functions as F

from linetally.llm import language, quality, secrets, sentencepiece

ODD = [None, "", " ", "\n\t", "a", "Zürich 漢字 \U0001f600", "word " * 20_000, "x" * 30_000]


@pytest.fixture(scope="module")
def model() -> bytes:
    return sentencepiece.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def column(spark, texts, function):
    """Results of ``function`` for each text, beside a column whose name could clash."""
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "i int, text string, found string")
    return [r[0] for r in rows.select(function(F.col("text")).alias("r"), "i").orderBy("i").collect()]


def test_secrets_match_the_plain_expressions(spark):
    # made-up credentials for the test
    parts = ["password", "Token", "api_key", " ", ":", "=", '"', "AKIA", "abcdef0123456789", "XYZ0123456789",
             "é", "漢", "longvalue1234567", "\n", "."]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(500)] + ODD
    plain = {
        "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                              re.I | re.A), lambda m: len(m[2]) >= 12),
        "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
        "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 16),
    }
    found = column(spark, texts, secrets.secret_spans)
    for text, spans in zip(texts, found):
        for kind, (pattern, long_enough) in plain.items():
            expected = [m.span() for m in pattern.finditer(text or "") if long_enough(m)]
            assert [(s.start, s.end) for s in spans if s.kind == kind] == expected
        assert [s.start for s in spans] == sorted(s.start for s in spans)


def test_ids_are_those_of_the_library_and_decode_back(spark, model):
    rng = random.Random(6)
    parts = [" ", "  ", "\n", "the", "ing", "é", "漢字", "\U0001f600", "aaaa", "▁", "<s>", "<0x0A>", "\x00", "0123"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(500)] + ODD + ["中文文本的是" * 500]
    expected = library.SentencePieceProcessor(model_proto=model).encode([t or "" for t in texts])
    assert column(spark, texts, lambda t: sentencepiece.encode(t, model)) == expected
    decoded = column(spark, texts, lambda t: sentencepiece.decode(sentencepiece.encode(t, model), model))
    assert decoded == [(t or "").replace("▁", " ") for t in texts]
    both = column(spark, texts, lambda t: sentencepiece.round_trip(t, model))
    assert [r.ids for r in both] == expected and [r.text for r in both] == decoded


def test_long_words_merge_like_those_of_the_library(model):
    rng = random.Random(11)
    alphabets = ["ab", "-=", "etaoin", "abcdefghijklmnopqrstuvwxyz", "0123456789abcdef", "的是中文x"]
    words = ["".join(rng.choices(letters, k=n)) for letters in alphabets for n in (17, 300, 4000)] + ["-" * 5000, "ab" * 900]
    ids, ends = sentencepiece.encode_texts(model, words)
    found = [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])]
    assert found == library.SentencePieceProcessor(model_proto=model).encode(words)


def test_ids_of_no_rows(spark, model):
    rows = spark.createDataFrame([], "text string")
    assert rows.select(sentencepiece.round_trip(F.col("text"), model)).count() == 0


def test_languages_are_told_apart(spark):
    english, german = "the man with the thing ", "der Mann mit dem Ding und "
    rows = [(english * n, "en") for n in range(1, 9)] + [(german * n, "de") for n in range(1, 9)] + [(None, "en"), ("x", None)]
    filters = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert filters.languages == ["de", "en"]
    found = column(spark, ["The thing!", "Und das Ding", *ODD, "12 !"], lambda t: language.language(t, filters))
    assert [r.lang for r in found[:2]] == ["en", "de"]
    assert [r.lang for r in found[2:6]] + [found[-1].lang] == ["und"] * 5
    assert all(0 <= r.score <= 1 for r in found)


def test_without_examples_no_language_is_known(spark):
    filters = language.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert column(spark, ["word", None], lambda t: language.language(t, filters))[0].lang == "und"


def test_quality_follows_the_nearest_labels(spark):
    good = [(i, f"A quiet sentence about number {i} and what it means to us.", 1) for i in range(30)]
    bad = [(100 + i, f"$$$ BUY!!! {i} ### NOW!!! &&&", 0) for i in range(30)]
    rows = spark.createDataFrame(good + bad + [(200, None, 1), (201, "", None)], "doc_id int, text string, label int")
    voters = quality.fit_voters(rows, rows.select("doc_id", "label"))
    scores = column(spark, ["Another quiet sentence about us.", "$$$ BUY!!! ###", *ODD], lambda t: quality.quality_score(t, voters))
    assert scores[0] > 0.9 and scores[1] < 0.1
    assert all(0 <= s <= 1 for s in scores)


def test_sampled_counts_take_no_room_for_absent_ngrams():
    texts = pa.array(["Some words, and 12 more of them.", "", None, "ab", "a" * 500])
    packed = quality._packed_counts(texts)
    # at most two n-grams for each byte, one by its bytes and one by their kinds
    assert [len(value.as_py()) <= 12 * len(text.as_py() or "") for value, text in zip(packed, texts)] == [True] * 5
    assert (quality._unpacked_counts(pa.chunked_array([packed])) == np.concatenate(list(quality._blocks(texts)))).all()


def test_quality_without_labels_is_even(spark):
    empty = spark.createDataFrame([], "doc_id int, text string, label int")
    voters = quality.fit_voters(empty, empty)
    assert column(spark, ["a text", None], lambda t: quality.quality_score(t, voters)) == [0.5, 0.5]
