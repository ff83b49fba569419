"""Shingle hashes against sets of word sequences, on made-up texts."""

import random

import pyarrow as pa
import pytest

from linetally.llm import linking


def plain(text, size):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = "".join(" " if c in "\t\n\v\f\r" else c for c in lowered).split(" ")
    words = [word for word in words if word]
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


@pytest.mark.parametrize("slice_bytes", [1, 300, 1 << 21])
def test_sets_are_equal_where_shingles_are(monkeypatch, slice_bytes):
    monkeypatch.setattr(linking, "_TEXT_BYTES", slice_bytes)
    rng = random.Random(3)
    parts = ["a", "A", "b", "ab", "ba", "é", "É", " ", "\u0085", "\0", "a\0", " ", "  ", "\n", "\v", "漢字", "x" * 50]
    texts = [None, "", " ", "a", " a ", "A", "b" * 5000, "b" * 5001, *("".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(400))]
    texts += ["a " * 9, "a b a b a b", " \n" * 900 + "a"]
    for size in (1, 2, 4):
        found = [s.tolist() for s in linking.shingle_sets(pa.array(texts), size)]
        expected = [plain(text, size) for text in texts]
        assert [len(s) for s in found] == [len(s) for s in expected]
        known = {}
        for hashes, shingles in zip(found, expected):
            assert hashes == sorted(hashes)
            assert known.setdefault(shingles, hashes) == hashes
        assert len({tuple(hashes) for hashes in known.values()}) == len(known)
        union = {shingle for shingles in expected for shingle in shingles}
        assert len({h for hashes in found for h in hashes}) == len(union)
    assert linking.shingle_sets(pa.array([], pa.string()), 5) == []
