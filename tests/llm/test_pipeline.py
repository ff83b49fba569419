"""Each stage of the corpus pipeline on small made-up documents, odd rows included."""

import os
from collections import Counter

import corpus_pipeline as pipeline
import pytest
import sentencepiece as library

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PROSE = "A quiet sentence about number {} and what it means to us all in the end of a long day."
JUNK = "$$$ BUY!!! {} ### NOW!!! &&& $$$"


def docs(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, None if text is None else len(text)) for i, text, source in rows], DOCS)


@pytest.fixture
def labelled(spark, tmp_path):
    """A folder with labels for documents 0 to 29, good ones, and 100 to 129, junk."""
    labels = [(i, 1) for i in range(30)] + [(100 + i, 0) for i in range(30)] + [(None, 1), (5000, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_good_documents_stay(spark, labelled):
    rows = [(i, PROSE.format(i), "a") for i in range(40)] + [(100 + i, JUNK.format(i), "a") for i in range(40)]
    rows += [(39, PROSE.format(39), "a"), (None, PROSE.format(7), None)]
    kept = pipeline.good_documents(spark, docs(spark, rows), labelled)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert Counter(r.doc_id for r in kept.collect()) == Counter([*range(40), 39, None])


def test_lines_of_many_sources_go(spark):
    rows = [(i, f"own {i}\nAll rights reserved.", f"s{i}") for i in range(6)]
    rows += [(6, "All rights reserved.", "s1"), (7, None, "s1"), (8, "", None), (3, rows[3][1], "s3"), (None, "own", None)]
    found = pipeline.without_boilerplate(spark, docs(spark, rows), "").collect()
    expected = [(0, rows[0][1])] + [(i, f"own {i}") for i in (1, 2, 3, 3, 4, 5)] + [(7, None), (8, ""), (None, "own")]
    assert Counter((r.doc_id, r.text) for r in found) == Counter(expected)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in found)


def test_the_first_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(100))
    rows = [(4, text, "a"), (2, text + " more", "b"), (9, text, None), (5, "something else", "a"), (5, "something else", "a"),
            (6, None, "a"), (7, "", "a"), (8, "", "a"), (None, text, "a")]
    found = pipeline.without_near_duplicates(spark, docs(spark, rows), "").collect()
    assert Counter(r.doc_id for r in found) == Counter([2, 5, 5, 6, 7, 8, None])


def test_sources_are_repeated_up_to_their_share(spark):
    rows = [(i, "w " * 10, "a") for i in range(50)] + [(100 + i, "w " * 10, "b") for i in range(100)]
    rows += [(200, None, "a"), (201, "", "b")]
    found = pipeline.mixed_sources(spark, docs(spark, rows), "").collect()
    # 2,250 words at 5 to 2 would be 1,607 of a, which ends at twice its 500; the rest is from b
    assert Counter(r.source for r in found) == {"a": 100, "b": 125}
    assert set(Counter(r.doc_id for r in found if r.source == "a").values()) == {2}


def test_texts_are_encoded_whole(spark):
    rows = [(1, PROSE.format(1), "a"), (1, PROSE.format(1), "a"), (2, None, None), (3, "", "a"), (None, "x" * 5000, "a")]
    found = pipeline.encoded_documents(spark, docs(spark, rows), "").collect()
    model = library.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert sorted((r.token_ids, r.text) for r in found) == sorted((model.encode(t or ""), t or "") for _, t, _ in rows)
    assert all(r.n_tokens == len(r.token_ids) for r in found)


@pytest.mark.parametrize("stage", [function for _, function in pipeline.STAGES])
def test_stages_take_an_empty_table(spark, labelled, stage):
    assert stage(spark, docs(spark, []), labelled).count() == 0
