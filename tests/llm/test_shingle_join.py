"""Groups of alike texts against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from linetally.llm import shingle_join
from tests.llm.test_corpus_operators import docs, groups


def rows_of(rng, n_bases, copies):
    rows = [(0, None, ""), (1, "", ""), (2, "Two words", ""), (3, "two WORDS", ""), (4, " \n", ""), (5, "one two three four five six", "")]
    passage = " ".join(f"p{i}" for i in range(30))
    for _ in range(n_bases):
        n = rng.choice([9, 12, 20, 60, 150])
        words = [f"w{rng.randrange(60)}" for _ in range(n)]
        for _ in range(rng.randint(1, copies)):
            copy = list(words)
            for _ in range(rng.randrange(1 + n // 20)):
                copy[rng.randrange(n)] = f"c{rng.randrange(9)}"
            copy += rng.choice([[], [], ["more"], passage.split()])
            rows.append((10 + len(rows), " ".join(copy), ""))
    return rows


@pytest.mark.parametrize("frequent, long_list", [(64, 128), (3, 2)])
def test_groups_are_those_of_all_pairs(spark, monkeypatch, frequent, long_list):
    monkeypatch.setattr(shingle_join, "_FREQUENT", frequent)
    monkeypatch.setattr(shingle_join, "_LONG_LIST", long_list)
    rows = rows_of(random.Random(frequent), 25, 8)
    sets, component = groups(rows, 5, 80)
    found = shingle_join.shingle_join(docs(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in found} == component
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}


@pytest.mark.parametrize("percent", [80, 50])
def test_short_texts_link_with_those_of_one_word_more(spark, percent):
    words = "a b c d e f g h i j k l m".split()
    rows = [(i, " ".join(words[:n]), "") for i, n in enumerate(range(3, 14))] + [(20, "b c d e f", ""), (21, "c d e f g h", "")]
    _, component = groups(rows, 5, percent)
    assert component[6] == component[5] if percent == 80 else component[3] == component[2]
    found = shingle_join.shingle_join(docs(spark, rows), 5, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == component


def test_odd_rows(spark):
    text = "a text of some more words that is here twice"
    rows = [(None, text, ""), (7, text, ""), (7, text, ""), (9, text.upper(), ""), (9, "another text under the same id", "")]
    found = shingle_join.shingle_join(docs(spark, rows)).collect()
    assert sorted(((r.doc_id or 0), r.n_shingles, r.component_id or 0) for r in found) == [(0, 6, 0), (7, 6, 7), (7, 6, 7), (9, 2, 9), (9, 6, 7)]
    assert shingle_join.shingle_join(docs(spark, [])).count() == 0


def test_a_crowd_stores_no_more_rows_than_first_shingles(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "_LONG_LIST", 8)
    stored, saved = [], shingle_join.saved

    def counted(df, purpose):
        table = saved(df, purpose)
        stored.append(table.count())
        return table

    monkeypatch.setattr(shingle_join, "saved", counted)
    common = " ".join(f"w{i}" for i in range(100))
    found = shingle_join.shingle_join(docs(spark, [(i, f"{common} end{i}", "") for i in range(40)])).collect()
    assert {r.component_id for r in found} == {0}
    # 97 shingles each, of which an alike text lacks 19 at most
    assert max(stored) <= 40 * (19 + 2)


def test_buckets_bound_what_sets_share_and_tell_long_ones_apart():
    rng = np.random.default_rng(5)
    shingles = rng.integers(0, 1 << 63, 400_000, np.uint64)
    same = np.full(300, 7, np.uint64) + (np.arange(300, dtype=np.uint64) << np.uint64(20))
    sets = [shingles[a:b] for a, b in ((0, 0), (0, 900), (100, 1100), (0, 1024), (0, 1025), (50, 1250), (0, 8000), (2000, 9500), (10_000, 18_000), (0, 400_000))]
    sets += [same, np.append(same, shingles[:1000])]
    pairs = [(a, b) for a in sets for b in sets]
    tables = [pa.array([shingle_join._buckets(pair[side]) for pair in pairs], pa.binary()) for side in (0, 1)]
    most = shingle_join._most_shared(*tables)
    assert all(len(np.intersect1d(a, b)) <= n for (a, b), n in zip(pairs, most))
    # 8,000 shingles each and none in common: to be alike at 80 % they would have to share 8/9 of them
    one, other = (pa.array([shingle_join._buckets(sets[i])], pa.binary()) for i in (6, 8))
    assert shingle_join._most_shared(one, other)[0] < 8000 * 8 / 9
