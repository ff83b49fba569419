"""Token alignment against a plain walk over all pairs of tokens."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece as library
import tokenizers as other_library

from linetally.llm import alignment, sentencepiece

FOLDER = os.environ.get("TOKENIZER_DIR", "")
ODD = [None, "", " ", "\n\n ", "a", "Zürich 漢字 \U0001f600", "word " * 3000, "x" * 3000, "a▁b", "<|endoftext|> <s>", "\x00",
       "=" * 700 + "-" * 501, "漢字仮名" * 300]


@pytest.fixture(scope="module")
def files():
    with open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "rb") as ranks:
        return alignment.Tokenizers(ranks.read(), sentencepiece.read_model(os.path.join(FOLDER, "piece_bpe_32k.model")))


def byte_values():
    """Byte of each character in the entries of a byte-level vocabulary: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {**{chr(b): b for b in plain}, **{chr(256 + n): b for n, b in enumerate(rest)}}


def groups_of(texts):
    """Groups (ids A, ids B) of each text."""
    one = other_library.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    other = library.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    values, found = byte_values(), []
    for text in texts:
        a = [(i, bytes(values[c] for c in one.id_to_token(i))) for i in one.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if other.is_byte(i) else p.replace("▁", " ").encode())
             for i in other.encode(text or "") for p in [other.id_to_piece(i)]]
        whole = b" " + (text or "").encode()
        groups, ends = [], []
        if text and b"".join(t for _, t in a) == b"".join(t for _, t in b) == whole:
            ends = [set(np.cumsum([len(t) for _, t in side]).tolist()) for side in (a, b)]
            cuts = sorted(ends[0] & ends[1])
            groups = [([], []) for _ in cuts]
            for side, tokens in enumerate((a, b)):
                end = 0
                for i, token in tokens:
                    end += len(token)
                    groups[int(np.searchsorted(cuts, end))][side].append(i)
        found.append(groups)
    return found


def test_groups_and_counts_are_those_of_a_plain_walk(spark, files, monkeypatch):
    monkeypatch.setattr(alignment, "_BLOCK_BYTES", 5000)
    rng = random.Random(4)
    parts = ["the ", "ing", " ", "  ", "\n", "é", "漢", "\U0001f600", "aaaa", "0123", "Interna", "tional", ".", "'s", "don't "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(200)] + ODD + ["the the"] * 3
    expected = groups_of(texts)
    links = [Counter((a, b) for one, other in groups for a in one for b in other) for groups in expected]
    count = Counter(pair for found in links for pair in found)
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    docs = spark.createDataFrame([(i, "x", t) for i, t in enumerate(texts)], "doc_id int, block string, text string")
    rows = alignment.saved(alignment.aligned(docs, files), "test")
    for row in alignment.linked_counts(rows).collect():
        groups, own = expected[row.doc_id], links[row.doc_id]
        assert row.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups), texts[row.doc_id]
        assert (row.n_a, row.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert (row.n_groups, row.n_links) == (len(groups), sum(own.values()))
        assert row.count_sum == sum(n * count[pair] for pair, n in own.items())
        assert row.n_best == sum(n for pair, n in own.items() if count[pair] == best[pair[0]])
    assert rows.count() == len(texts)


def test_alignment_of_nothing(spark, files):
    rows = alignment.saved(alignment.aligned(spark.createDataFrame([], "doc_id bigint, text string"), files), "test")
    assert alignment.linked_counts(rows).count() == 0
