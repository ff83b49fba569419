"""Encoding and decoding with a SentencePiece BPE model, many words at a time.

Encoding gives the ids of the ``sentencepiece`` library for models without a
normalisation table and with byte fallback.  The distinct words of many texts
form one flat array of symbols.  In every round the best pair of each word is
merged, and words without a further pair leave the array.  A merge can only
matter to pairs within the reach of the longest piece, so long words also merge
every pair that is the best one within that reach.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.llm.text import flat_utf8, gather_rows, slices

SPACE = "▁"
_BYTES_AT_ONCE = 2 << 20
_WORDS_KEPT = 200_000
_NONE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Pieces:
    """Tables of one model.

    Symbols are numbered: ids of pieces first, then characters that occur only
    within pieces.  ``pairs`` holds left * n_symbols + right of every pair that
    can merge, in ascending order; ``merged`` is the piece it gives and ``rank``
    its place in the order of merging.  ``reach`` is a power of two that no piece
    exceeds in characters.  ``steady`` marks pieces that no earlier merge extends,
    so that equal pairs nearby still come next.
    """

    ids: dict[str, int]
    n_symbols: int
    pairs: np.ndarray
    merged: np.ndarray
    rank: np.ndarray
    reach: int
    steady: np.ndarray
    text: np.ndarray
    text_ends: np.ndarray
    first_byte: int
    split: re.Pattern


@cache
def _pieces(model: bytes) -> Pieces:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [processor.id_to_piece(i) for i in range(len(processor))]
    plain = [i for i in range(len(names)) if not (
        processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))]
    if any(processor.is_unused(i) for i in plain) or not processor.is_byte(processor.piece_to_id("<0x00>")):
        raise ValueError("the model must have byte fallback and no unused pieces")
    ids = {names[i]: i for i in plain}
    for char in sorted({c for name in ids for c in name} - ids.keys()):
        ids[char] = len(names) + len(ids) - len(plain)
    n_symbols = max(ids.values()) + 1
    order = {i: n for n, i in enumerate(sorted(plain, key=lambda i: (-processor.get_score(i), i)))}
    rank = np.full(n_symbols, _NONE)
    rank[list(order)] = list(order.values())

    pairs, steady = {}, np.ones(n_symbols, bool)
    for i in plain:
        name = names[i]
        for cut in range(1, len(name)):
            left, right = ids.get(name[:cut]), ids.get(name[cut:])
            if left is not None and right is not None:
                pairs[left * n_symbols + right] = i
            for part in (left, right):
                if part is not None and rank[i] < rank[part]:
                    steady[part] = False
    keys = np.array(sorted(pairs), np.int64)
    merged = np.array([pairs[key] for key in keys.tolist()], np.int64)

    texts = [b""] * len(names)
    for i in plain:
        texts[i] = names[i].replace(SPACE, " ").encode()
    first_byte = processor.piece_to_id("<0x00>")
    for byte in range(256):
        texts[first_byte + byte] = bytes([byte])
    texts[processor.unk_id()] = " ⁇ ".encode()
    ends = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    # no piece has a space after another character, so texts can be cut there
    inner = any(re.search(f"[^{SPACE}]{SPACE}", name) for name in ids)
    reach = 1 << (max(map(len, ids)) - 1).bit_length()
    return Pieces(ids, n_symbols, keys, merged, rank[merged], reach, steady,
                  np.frombuffer(b"".join(texts), np.uint8), ends, first_byte,
                  re.compile("(?s).+" if inner else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+"))


def _pair_ranks(p: Pieces, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank and result of each pair of symbols; the highest number where a pair does not merge."""
    key = np.where((left < 0) | (right < 0), -1, left * p.n_symbols + right)
    at = np.minimum(np.searchsorted(p.pairs, key), len(p.pairs) - 1)
    known = p.pairs[at] == key
    return np.where(known, p.rank[at], _NONE), p.merged[at]


def _best_within(p: Pieces, rank: np.ndarray, result: np.ndarray) -> np.ndarray:
    """Whether each pair merges before all others that are at most ``reach`` places away."""
    edge = np.full(p.reach, _NONE)
    low, width = np.concatenate([edge, rank, edge]), 1
    while width < p.reach:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    before, after = low[:len(rank)], low[p.reach + 1:]
    best = (rank <= np.minimum(before, after)) & (rank < _NONE)
    # equal pairs merge one by one from the left, every second one where they overlap
    place = np.arange(len(rank))
    start = np.maximum.accumulate(np.where(np.append(True, rank[1:] != rank[:-1]), place, 0))
    return best & ((rank < before) | (p.steady[result] & best[start] & ((place - start) % 2 == 0)))


def _encode_words(p: Pieces, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all ``words`` (none empty), one after the other, and the offsets of the words."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    chars, inverse = np.unique(points, return_inverse=True)
    # characters without a piece become -1 - code point and never merge
    symbol = np.array([p.ids.get(chr(c), -1 - c) for c in chars.tolist()], np.int64)[inverse]
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    rank, result = _pair_ranks(p, symbol[:-1], symbol[1:])
    rank, result = np.append(rank, _NONE), np.append(result, 0)
    rank[:-1][word[:-1] != word[1:]] = _NONE

    done_symbol, done_word = [], []
    while len(symbol):
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        lengths = np.diff(np.append(starts, len(word)))
        best = np.minimum.reduceat(rank, starts)
        active = np.repeat(best < _NONE, lengths)
        if not active.all():
            done_symbol.append(symbol[~active])
            done_word.append(word[~active])
            symbol, word, rank, result = symbol[active], word[active], rank[active], result[active]
            lengths, best = lengths[best < _NONE], best[best < _NONE]
            if not len(symbol):
                break
        at = np.flatnonzero(rank == np.repeat(best, lengths))
        merging = np.zeros(len(rank), bool)
        merging[at[np.append(True, word[at[1:]] != word[at[:-1]])]] = True
        if lengths.max() > p.reach:
            long = np.flatnonzero(np.repeat(lengths > p.reach, lengths))
            merging[long[_best_within(p, rank[long], result[long])]] = True
        at = np.flatnonzero(merging)

        symbol[at] = result[at]
        keep = np.ones(len(symbol), bool)
        keep[at + 1] = False
        now = np.cumsum(keep)[at] - 1
        symbol, word, rank, result = symbol[keep], word[keep], rank[keep], result[keep]
        # only pairs beside a merge have changed
        near = np.zeros(len(symbol), bool)
        near[now] = near[np.maximum(now - 1, 0)] = True
        rank[near] = _NONE
        changed = np.flatnonzero(near[:-1])
        changed = changed[word[changed] == word[changed + 1]]
        rank[changed], result[changed] = _pair_ranks(p, symbol[changed], symbol[changed + 1])

    symbol = np.concatenate(done_symbol) if done_symbol else symbol
    word = np.concatenate(done_word) if done_word else word
    order = np.argsort(word, kind="stable")
    symbol, word = symbol[order], word[order]
    # characters that are no piece of their own are spelt as bytes
    names = {i: c for c, i in p.ids.items() if i >= len(p.text_ends) - 1}
    odd = np.flatnonzero((symbol < 0) | (symbol >= len(p.text_ends) - 1))
    if odd.size:
        spelt = [(chr(-1 - s) if s < 0 else names[s]).encode() for s in symbol[odd].tolist()]
        lengths = np.ones(len(symbol), np.int64)
        lengths[odd] = [len(s) for s in spelt]
        ends = np.cumsum(lengths)
        symbol, word = np.repeat(symbol, lengths), np.repeat(word, lengths)
        at = np.concatenate([np.arange(ends[i] - lengths[i], ends[i]) for i in odd])
        symbol[at] = np.frombuffer(b"".join(spelt), np.uint8).astype(np.int64) + p.first_byte
    return symbol.astype(np.int32), np.searchsorted(word, np.arange(len(words) + 1))


class _Known:
    """Ids of words met so far in this process, forgotten when they become too many."""

    def __init__(self) -> None:
        self.numbers: dict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def learn(self, p: Pieces) -> None:
        """Encode the words numbered since the last call."""
        new = list(islice(self.numbers, len(self.ends) - 1, None))
        if new:
            ids, ends = _encode_words(p, new)
            self.ends = np.concatenate([self.ends, ends[1:] + len(self.ids)])
            self.ids = np.concatenate([self.ids, ids])


_known: dict[bytes, _Known] = {}


def encode_texts(model: bytes, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, one after the other, and the offsets of the texts."""
    p = _pieces(model)
    known = _known.get(model)
    if known is None or len(known.numbers) > _WORDS_KEPT:
        known = _known[model] = _Known()
    number = known.numbers.__getitem__
    rows = [np.array(list(map(number, p.split.findall(SPACE + text.replace(" ", SPACE)))), np.int64)
            if text else np.zeros(0, np.int64) for text in texts]
    known.learn(p)
    counts = np.concatenate([[0], np.cumsum([len(row) for row in rows])]).astype(np.int64)
    ids, ends = gather_rows(known.ids, known.ends, np.concatenate([np.zeros(0, np.int64), *rows]))
    return ids, ends[counts]


def piece_bytes(model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that all ids stand for, one after the other, and their offsets."""
    p = _pieces(model)
    return p.text, p.text_ends


def decode_ids(model: bytes, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
    """Text of each row of ids.  Bytes that are no UTF-8 become U+FFFD; control ids have no text."""
    p = _pieces(model)
    data, ends = gather_rows(p.text, p.text_ends, ids)
    data, ends = data.tobytes(), ends[offsets].tolist()
    texts = []
    for i, (start, stop) in enumerate(zip(ends[:-1], ends[1:])):
        # the space that encoding puts before each text
        starts_plain = stop > start and not p.first_byte <= ids[offsets[i]] < p.first_byte + 256
        texts.append(data[start + (starts_plain and data[start] == 0x20):stop].decode("utf-8", "replace"))
    return texts


def read_model(path: str) -> bytes:
    """The bytes of a model file, which are sent to the executors with each task (about half a megabyte)."""
    with open(path, "rb") as file:
        return file.read()


def _encode_column(model: bytes, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat_utf8(texts)
    parts, lengths = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for i, j in slices(offsets, _BYTES_AT_ONCE):
        flat = data[offsets[i]:offsets[j]].tobytes()
        at = (offsets[i:j + 1] - offsets[i]).tolist()
        ids, ends = encode_texts(model, [flat[a:b].decode() for a, b in zip(at[:-1], at[1:])])
        parts.append(ids)
        lengths.append(np.diff(ends))
    return np.concatenate(parts), np.cumsum(np.concatenate(lengths))


def _decode_column(model: bytes, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    parts = [pa.array(decode_ids(model, ids[ends[i]:ends[j]], ends[i:j + 1] - ends[i]), pa.string())
             for i, j in slices(ends, _BYTES_AT_ONCE // 8)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def encode(text: Column, model: bytes) -> Column:
    """Ids of ``text`` without begin or end ids: array of int, empty for a null or empty text."""

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        ids, ends = _encode_column(model, texts)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))

    return run.asNondeterministic()(text)


def round_trip(text: Column, model: bytes) -> Column:
    """Struct of the ``ids`` of ``text`` and the ``text`` that they decode to.

    One Python worker does both; ``decode`` after ``encode`` would hold two at
    a time.
    """

    @F.arrow_udf("struct<ids:array<int>,text:string>")
    def run(texts: pa.Array) -> pa.Array:
        ids, ends = _encode_column(model, texts)
        rows = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
        return pa.StructArray.from_arrays([rows, _decode_column(model, ids, ends)], ["ids", "text"])

    # Spark repeats a deterministic function for every field that is read
    return run.asNondeterministic()(text)


def decode(ids: Column, model: bytes) -> Column:
    """Text of an array of ids; empty for a null or empty array."""

    @F.arrow_udf("string")
    def run(rows: pa.Array) -> pa.Array:
        rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
        lengths = np.asarray(rows.value_lengths().fill_null(0))
        ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        return _decode_column(model, np.asarray(rows.flatten()), ends)

    return run(ids)
