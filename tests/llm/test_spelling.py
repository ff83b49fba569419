"""Spelling variants against a comparison of all pairs of words."""

import random

import pytest

from linetally.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts, ratio=5):
    near = {w: sorted((-counts[v], v) for v in counts if one_edit(w, v)) for w in counts}
    form = {w: v[0][1] if v and -v[0][0] >= ratio * counts[w] else None for w, v in near.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("frequent", [20_000, 20])
def test_variants_are_those_of_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(spelling, "_FREQUENT", frequent)
    rng = random.Random(3)
    counts = {"aaaaaa": 5, "aaaaaaa": 30, "aaaaaaaa": 200, "ananan": 7, "anananan": 7, "ananana": 40, "größer": 50, "grösser": 5,
              "ababab": 6, "bababa": 6}
    for _ in range(60):
        word = "".join(rng.choices("abcdeé", k=rng.randint(6, 9)))
        for _ in range(4):
            at = rng.randrange(len(word))
            changed = word[:at] + rng.choice(["", "a", "b", word[at] + "c"]) + word[at + 1:]
            for w in (word, changed):
                if len(w) >= 6:
                    counts[w] = rng.choice([5, 6, 9, 45, 300])
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [("seldom",)] * 4 + [("short",)] * 50 + [(None,)] * 9
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string"))
    assert {tuple(r) for r in found.collect()} == expected(counts)


def test_words_are_runs_of_letters(spark):
    rows = [(1, "Über den FLUSS, x2y Straße!", "a"), (2, None, "b"), (3, "", "c"), (4, "12 \n", "d")]
    found = spelling.letter_words(spark.createDataFrame(rows, "doc_id int, text string, Word string"))
    assert found.columns == ["doc_id", "word"]
    assert [tuple(r) for r in found.collect()] == [(1, w) for w in ("Über", "den", "fluss", "x", "y", "straße")]


def test_variants_of_nothing(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
