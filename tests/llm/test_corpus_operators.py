"""Deduplication, mixing, search and likelihood against brute force on small made-up rows."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linetally.llm import language_model, line_dedup, mixing, near_duplicates, neighbours, spots, vector_search
from linetally.session import new_run_folder

DOCS = "doc_id bigint, text string, source string, hash string"


def docs(spark, rows):
    """Documents with one more column, whose name the operators use themselves."""
    return spark.createDataFrame([(i, t, s, "x") for i, t, s in rows], DOCS)


def test_lines_of_many_sites_stay_only_in_the_first_document(spark):
    rows = [(i, f"own line {i}\nshared by all\n\nshared by few {i % 8}", f"s{i}") for i in range(12)]
    rows += [(50, None, "s1"), (51, "", None), (52, "shared by all", None), (None, "shared by all", "s3"), (3, rows[3][1], "s3")]
    found = line_dedup.remove_boilerplate(docs(spark, rows), min_sites=10, removed_col="cut").collect()
    assert len(found) == len(rows)
    for row in found:
        before = next(t for i, t, _ in rows if i == row.doc_id)
        if row.doc_id in (0, None, 50, 51):
            assert row.text == before and row.cut == 0
        else:
            assert row.text == "\n".join(line for line in before.split("\n") if line != "shared by all") and row.cut == 1


def test_line_dedup_of_nothing(spark):
    assert line_dedup.remove_boilerplate(docs(spark, [])).count() == 0


def test_site_limit_follows_the_number_of_sites(spark):
    for sites, limit in ((0, 3), (2, 3), (7, 4), (12, 6), (20, 10), (50, 10)):
        assert line_dedup.site_limit(docs(spark, [(i, "t", f"s{i % sites}") for i in range(3 * sites)])) == limit
    # four sites and the rows without one: a line on three of these five is boilerplate, one on two is not
    rows = [(i, f"own {i}\nthree" + "\ntwo" * (i < 2), f"s{i}") for i in range(3)] + [(3, "own 3", "s3"), (4, None, None)]
    texts = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(docs(spark, rows)).collect()}
    assert texts == {0: "own 0\nthree\ntwo", 1: "own 1\ntwo", 2: "own 2", 3: "own 3", 4: None}


def groups(rows, size, percent):
    """Component of each id, by comparing all pairs."""
    sets = {}
    for i, text, _ in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j:j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    return sets, component


def test_near_duplicates_are_those_of_all_pairs(spark):
    rng = random.Random(7)
    rows = [(0, None, ""), (1, "", ""), (2, "Two words", ""), (3, "two WORDS", ""), (4, " \n", "")]
    for base in range(6):
        words = [f"w{rng.randrange(400)}" for _ in range(60)]
        for _ in range(6):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(60)] = "changed"
            rows.append((10 + len(rows), " ".join(copy), ""))
    sets, component = groups(rows, 4, 80)
    found = near_duplicates.near_duplicates(docs(spark, rows), shingle_words=4).collect()
    assert {r.doc_id: r.component_id for r in found} == component
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicates_are_found_in_a_crowd_of_almost_alike_texts(spark):
    # made-up texts of one template at 77 % to each other; the last 40 have a partner at 80 %
    template = [f"t{i}" for i in range(174)]
    rows = [(i, " ".join(template + [f"own{i}x{j}" for j in range(26)]), "") for i in range(1500)]
    rows += [(2000 + i, " ".join(template + [f"own{i}x{j}" for j in range(4)] + [f"new{i}x{j}" for j in range(22)]), "")
             for i in range(1460, 1500)]
    found = near_duplicates.near_duplicates(docs(spark, rows), shingle_words=1).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - 2000 if i >= 2000 else i for i, _, _ in rows}


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(docs(spark, [])).count() == 0


def test_mix_meets_each_target(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randrange(40), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(300)]
    rows += [(400, None, "a"), (401, "", "empty")]
    found = mixing.mixture(docs(spark, rows)).collect()
    sources = {i: s for i, _, s in rows}
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        taken[sources[r.doc_id]] += r.taken
        size[sources[r.doc_id]] += r.size
        target[sources[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    assert all(target[s] <= 2 * size[s] for s in target)
    assert math.isclose(sum(target.values()), 1.5 * sum(size.values()))
    # sources below their limit share by weight: a 5, b 2, c 1, empty 5, null 2
    weights = {"a": 5, "b": 2, "c": 1, "empty": 5, None: 2}
    free = {round(target[s] / weights[s], 6) for s in target if target[s] < 2 * size[s]}
    assert len(free) <= 1
    assert sorted(found) == sorted(mixing.mixture(docs(spark, rows)).collect())
    assert mixing.mixed_documents(docs(spark, rows)).columns == DOCS.replace(" bigint", "").replace(" string", "").split(", ")
    assert mixing.mixture(docs(spark, [])).count() == 0


def test_one_source_of_most_rows_is_joined_in_many_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        for source in ("hot", None):
            found = mixing.mixture(docs(spark, [(i, "a b c", source) for i in range(800)] + [(900, "a", "other")]))
            tasks = Counter(r.task for r in found.select(F.spark_partition_id().alias("task")).collect())
            assert len(tasks) >= 6 and max(tasks.values()) <= 300
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_vector_search_is_exact(spark):
    rng = random.Random(9)
    rows = [(i, [rng.randrange(-5, 6) for _ in range(12)]) for i in range(300)] + [(300, None), (301, []), (5, [1] * 12)]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    found = vector_search.nearest_vectors(table, table.where("vec_id % 50 = 0"), 7).collect()
    for query in range(0, 300, 50):
        own = dict(rows)[query] if query != 5 else None
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in rows if v is not None and i != query)
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == scores[:7]


@pytest.mark.parametrize("largest", [1, 40, 2 ** 20, 2 ** 29])
def test_many_queries_share_their_search(spark, monkeypatch, largest):
    """Ties, repeated ids and vectors of several lengths, in several blocks and for more queries than are scored at once."""
    monkeypatch.setattr(vector_search, "_VECTORS_PER_BLOCK", 150)
    monkeypatch.setattr(vector_search, "_QUERIES_PER_BLOCK", 100)
    rng = random.Random(largest)
    rows = [(rng.randrange(250), [rng.randint(-largest, largest) for _ in range(rng.choice([0, 3, 9]))]) for _ in range(400)]
    rows += [*rows[:30], (None, [1]), (7, None)]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    nearest = vector_search.nearest_vectors(table, table.where("vec_id % 2 = 0"), 5)
    # whole blocks go to the search without a Python object for each vector
    assert "FlatMapCoGroupsInArrow" in nearest._jdf.queryExecution().toString()
    kept = {(i, tuple(v)) for i, v in rows if i is not None and v is not None}
    expected = {}
    for query, own in kept:
        if query % 2 == 0:
            scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in kept if i != query)
            expected[query] = sorted(expected.get(query, []) + scores[:5])[:5]
    found = {query: [] for query in expected}
    for r in sorted(nearest.collect(), key=lambda r: r.rank):
        found[r.query_id].append((-r.score, r.vec_id))
    assert found == expected
    assert vector_search.nearest_vectors(table.limit(0), table.limit(0), 5).count() == 0


def test_vectors_with_odd_components_take_no_part(spark):
    table = spark.createDataFrame([([0.5, -0.01],), ([1.0, float("nan")],), ([None, 1.0],), (None,), ([float("inf")],)], "v array<float>")
    assert [r[0] for r in table.select(vector_search.scaled_vector(F.col("v"))).collect()] == [[32, -1], None, None, None, None]


def test_each_row_meets_the_next(spark):
    rows = [(i * 3, f"t{i}") for i in range(9000)]
    random.Random(1).shuffle(rows)
    found = neighbours.with_next(spark.createDataFrame(rows, "doc_id bigint, text string"), "doc_id", "text", "after").collect()
    assert {r.doc_id: r.after for r in found} == {i * 3: f"t{(i + 1) % 9000}" for i in range(9000)}


def test_spots_survive_short_insertions():
    text = "The river of the old town was high and the people on the bridge were waiting for a boat. " * 3
    one, other, far = spots.spot_signatures([text, "Home | Login | " + text, "Nothing in common here with that one."])
    assert spots.likeness(one, other) > 0.8 > 0.2 > spots.likeness(one, far)
    assert spots.likeness(one, far, least=0.9) == 0.0
    empty, blank = spots.spot_signatures(["", " "])
    assert spots.likeness(empty, blank) == 1.0 and spots.pack(empty) == ""


def test_likelihood_matches_exact_counts(spark):
    rng = random.Random(10)
    rows = [(i, " ".join(f"W{min(rng.randrange(50), rng.randrange(50))}" for _ in range(rng.randrange(60))), "") for i in range(200)]
    rows += [(300, None, ""), (301, "", ""), (302, "never seen", "")]
    table = docs(spark, rows)
    model = language_model.fit_language_model(table.where("doc_id < 150").select("text"))
    tokens = {i: [*(t or "").lower().split(), ""] for i, t, _ in rows}
    counts = Counter(w for i, ws in tokens.items() if i < 150 for w in ws)
    total = sum(counts.values())
    assert (model.tokens, model.vocabulary) == (total, len(counts))
    for r in language_model.score_texts(table, model).collect():
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r.n_tokens, r.n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert math.isclose(r.base_score, base, abs_tol=1e-9)
        assert r.score < 0


def test_likelihood_knows_every_pair_however_large_the_filter(spark, monkeypatch):
    # segments so small that the made-up texts need many
    monkeypatch.setattr(language_model, "_SEGMENT_TOKENS", 200)
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(20)), "") for i in range(60)]
    # the same words in an order that was never seen
    rows += [(100 + i, " ".join(reversed(t.split())), "") for i, t, _ in rows] + [(None, None, "")]
    table = docs(spark, rows)
    training = table.where("doc_id < 100").select("text")
    whole, in_segments = (language_model.fit_language_model(training, sent_bytes=n) for n in (1 << 20, 1))
    assert whole.segments > 4 and whole.sent is not None and in_segments.sent is None
    found = {r.doc_id: r for r in language_model.score_texts(table, whole).collect()}
    assert found == {r.doc_id: r for r in language_model.score_texts(table, in_segments).collect()}
    # each pair was seen once, after a word that was seen once
    assert all(found[i].score > -15 and found[100 + i].score < -40 for i in range(60))


def test_likelihood_keeps_slices_of_texts_out_of_columnar_files(spark, monkeypatch):
    # readers of such files hold thousands of rows at once, and a slice is a row of about a megabyte
    folders = []
    monkeypatch.setattr(language_model, "new_run_folder", lambda *a: folders.append(new_run_folder(*a)) or folders[-1])
    table = docs(spark, [(i, f"some words {i}", "") for i in range(9)])
    model = language_model.fit_language_model(table.select("text"), sent_bytes=1)
    assert language_model.score_texts(table, model).count() == 9
    assert len(folders) == 3 and not any("tokens" in spark.read.parquet(folder).columns for folder in folders)


def test_shares_of_all_words_add_up_to_one_after_rare_and_frequent_words(spark):
    rng = random.Random(4)
    # word i is about 1 / i as frequent as the first one, so most are seen once or twice
    texts = [" ".join(f"w{int(3000 ** rng.random())}" for _ in range(40)) for _ in range(250)]
    words = [t.split() for t in texts]
    counts = Counter(w for ws in words for w in ws)
    model = language_model.fit_language_model(docs(spark, [(i, t, "") for i, t in enumerate(texts)]).select("text"))
    by_count = [w for w, _ in counts.most_common()]

    def total(before):
        table = docs(spark, [(i, f"{before} {w}", "") for i, w in enumerate([*counts, ""])])
        tokens = table.select(language_model.token_hashes(F.col("text")).alias("t")).toArrow()["t"]
        (_, _, part), = language_model._slices(tokens)
        # the second token of each text is the word after ``before``
        return language_model._shares_at_hand(model, model.sent, part, 0.4)[part.ends[:-1] + 1].sum()

    assert all(0.95 < total(word) < 1.05 for word in by_count[:5])
    # the filter's errors differ from word to word, but not on average
    assert 0.95 < sum(map(total, by_count[-50:])) / 50 < 1.05


def test_likelihood_without_training_texts_or_without_texts(spark):
    empty = docs(spark, [])
    model = language_model.fit_language_model(empty.select("text"))
    (row,) = language_model.score_texts(docs(spark, [(1, "two words", "")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0.0, 0.0)
    assert language_model.score_texts(empty, model).count() == 0
