"""Aligning the tokens that two tokenizers make of the same texts.

Each text is encoded byte-level (side A) and with SentencePiece (side B).  Both
sides spell the same bytes, so the offsets where tokens of both sides end cut
them into groups.  Two pointers find these cuts as in a merge of sorted lists.
All texts of a batch advance in lockstep: one step moves the pointers of every
text that is not finished, and finished ones leave the arrays.  A long text is
dealt over several pairs of pointers.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.llm import sentencepiece
from linetally.llm.storage import saved
from linetally.llm.text import flat_utf8, gather_rows, slices

# how texts are split before byte pairs are merged
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BYTES_AT_ONCE = 1 << 20
# bytes of text whose links are looked up together
_BLOCK_BYTES = 16 << 20
_TOKENS_PER_LANE = 128
# groups with more links are reduced to different ids first
_LINKS_AT_ONCE = 1 << 12
_ID_BITS = 24


@dataclass(frozen=True)
class Tokenizers:
    """Contents of a file of byte-level ranks (A) and of a SentencePiece model (B)."""

    ranks: bytes
    model: bytes


@cache
def _byte_level(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray, np.ndarray]:
    """The encoder, the bytes of all ids and their offsets."""
    entries = {base64.b64decode(token): int(i) for token, i in map(bytes.split, ranks.splitlines())}
    texts = [b""] * (max(entries.values()) + 1)
    for token, i in entries.items():
        texts[i] = token
    ends = np.cumsum([0] + [len(text) for text in texts])
    encoder = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=entries, special_tokens={})
    return encoder, np.frombuffer(b"".join(texts), np.uint8), ends


@cache
def _decimals(n: int) -> tuple[np.ndarray, np.ndarray]:
    """0 .. ``n`` - 1 in decimal, each with room for a separator."""
    texts = [f"{i}," for i in range(n)]
    return np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0] + [len(text) for text in texts])


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, starts_a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of both sides that end at the same byte, as ascending indexes into ``ends_a`` and ``ends_b``.

    ``starts_a`` holds the first token of each text and the number of all
    tokens.  Both sides of a text end at the same byte.
    """
    lanes = np.unique(np.concatenate([starts_a, np.arange(0, len(ends_a), _TOKENS_PER_LANE)]))
    a, stop = lanes[:-1].copy(), lanes[1:]
    b = np.where(a > 0, np.searchsorted(ends_b, ends_a[a - 1], "right"), 0) if len(a) else a
    cuts_a, cuts_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        cut = end_a == end_b
        cuts_a.append(a[cut])
        cuts_b.append(b[cut])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        active = a < stop
        if not active.all():
            a, b, stop = a[active], b[active], stop[active]
    return np.sort(np.concatenate(cuts_a)), np.sort(np.concatenate(cuts_b))


def _links(ids_a: np.ndarray, ids_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray,
           text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different (text, id pair) of all links, and how many links each stands for.

    Group g holds the tokens from ``first_a[g]`` to ``first_a[g + 1]``, and so
    on, and belongs to ``text[g]``.  A pair is id A * 2**24 + id B.
    """
    n_a, n_b = np.diff(first_a), np.diff(first_b)
    small = np.flatnonzero(n_a * n_b <= _LINKS_AT_ONCE)
    counts = (n_a * n_b)[small]
    group = np.repeat(small, counts)
    place = np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)
    parts = [(text[group], ids_a[first_a[group] + place // n_b[group]] << _ID_BITS | ids_b[first_b[group] + place % n_b[group]],
              np.ones(len(group), np.int64))]
    for g in np.flatnonzero(n_a * n_b > _LINKS_AT_ONCE).tolist():
        one, times_one = np.unique(ids_a[first_a[g]:first_a[g + 1]], return_counts=True)
        other, times_other = np.unique(ids_b[first_b[g]:first_b[g + 1]], return_counts=True)
        pairs = (one[:, None] << _ID_BITS | other).ravel()
        parts.append((np.full(len(pairs), text[g]), pairs, np.outer(times_one, times_other).ravel()))
    owner, pair, times = (np.concatenate(column) for column in zip(*parts))
    order = np.lexsort((pair, owner))
    owner, pair, times = owner[order], pair[order], times[order]
    new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (pair[1:] != pair[:-1]))) if len(pair) else order
    return owner[new], pair[new], np.add.reduceat(times, new) if len(new) else times


def _spelt_groups(ids_a: np.ndarray, ids_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of ``a1,a2|b1;`` for all groups, one after the other, and the offset of each group."""
    n_a, n_b = np.diff(first_a), np.diff(first_b)
    at_a = np.arange(len(ids_a)) + np.repeat(first_b[:-1], n_a)
    at_b = np.arange(len(ids_b)) + np.repeat(first_a[1:], n_b)
    ids = np.zeros(len(ids_a) + len(ids_b), np.int64)
    ids[at_a], ids[at_b] = ids_a, ids_b
    spelt, ends = gather_rows(*_decimals(1 << max(1, int(ids.max(initial=0)).bit_length())), ids)
    spelt[ends[first_a[1:] + first_b[:-1]] - 1] = ord("|")
    spelt[ends[first_a[1:] + first_b[1:]] - 1] = ord(";")
    return spelt, ends[first_a + first_b]


def align_texts(tokenizers: Tokenizers, texts: list[str]) -> dict[str, pa.Array]:
    """Columns of ``aligned`` but for the id and the block, for each of ``texts``."""
    encoder, bytes_a, ends_a = _byte_level(tokenizers.ranks)
    bytes_b, ends_b = sentencepiece.piece_bytes(tokenizers.model)
    rows_a = [encoder.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64) if text else np.zeros(0, np.int64)
              for text in texts]
    ids_a, starts_a = np.concatenate([np.zeros(0, np.int64), *rows_a]), np.cumsum([0] + [len(row) for row in rows_a])
    ids_b, starts_b = sentencepiece.encode_texts(tokenizers.model, texts)
    ids_b = ids_b.astype(np.int64)

    # texts that a side does not spell byte by byte have no tokens
    data_a, offsets_a = gather_rows(bytes_a, ends_a, ids_a)
    data_b, offsets_b = gather_rows(bytes_b, ends_b, ids_b)
    data_a, data_b, at_a, at_b = data_a.tobytes(), data_b.tobytes(), offsets_a[starts_a].tolist(), offsets_b[starts_b].tolist()
    same = np.array([bool(text) and data_a[at_a[i]:at_a[i + 1]] == data_b[at_b[i]:at_b[i + 1]] == b" " + text.encode()
                     for i, text in enumerate(texts)], bool)
    n_a, n_b = np.where(same, np.diff(starts_a), 0), np.where(same, np.diff(starts_b), 0)
    ids_a, ids_b = ids_a[np.repeat(same, np.diff(starts_a))], ids_b[np.repeat(same, np.diff(starts_b))]
    starts_a = np.append(0, np.cumsum(n_a))

    cut_a, cut_b = common_ends(np.cumsum(np.diff(ends_a)[ids_a]), np.cumsum(np.diff(ends_b)[ids_b]), starts_a)
    first_a, first_b = np.append(0, cut_a + 1), np.append(0, cut_b + 1)
    text_of = np.searchsorted(starts_a, first_a[:-1], "right") - 1
    groups = np.searchsorted(text_of, np.arange(len(texts) + 1))
    owner, pairs, times = _links(ids_a, ids_b, first_a, first_b, text_of)
    spelt, at = _spelt_groups(ids_a, ids_b, first_a, first_b)
    spelt, at = spelt.tobytes(), at[groups].tolist()
    links = np.append(0, np.cumsum(np.diff(first_a) * np.diff(first_b)))[groups]
    ends = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
    return {
        "n_a": pa.array(n_a, pa.int64()), "n_b": pa.array(n_b, pa.int64()), "n_groups": pa.array(np.diff(groups), pa.int64()),
        "n_links": pa.array(np.diff(links), pa.int64()),
        "groups": pa.array([spelt[a:max(a, b - 1)].decode() for a, b in zip(at[:-1], at[1:])], pa.string()),
        "pairs": pa.ListArray.from_arrays(ends, pa.array(pairs, pa.int64())),
        "times": pa.ListArray.from_arrays(ends, pa.array(times, pa.int64())),
    }


def aligned(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Tokens of each row (doc_id bigint, text) of ``docs`` in groups that begin and end at the same bytes on both sides.

    ``n_a``, ``n_b`` and ``n_groups`` count tokens and groups.  ``groups`` lists
    the ids as ``a1,a2|b1;a3|b2``.  Every token of side A is linked with every
    one of side B in its group: ``n_links`` counts these links, ``pairs`` holds
    their different pairs of ids and ``times`` the links of each pair.
    ``block`` names the rows that were aligned together.  A text that is null,
    empty or not spelt byte by byte has no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n_bytes = TaskContext.get().partitionId(), 0
        for batch in batches:
            data, offsets = flat_utf8(batch["text"])
            for i, j in slices(offsets, _BYTES_AT_ONCE):
                flat, at = data[offsets[i]:offsets[j]].tobytes(), (offsets[i:j + 1] - offsets[i]).tolist()
                columns = align_texts(tokenizers, [flat[a:b].decode() for a, b in zip(at[:-1], at[1:])])
                block = pa.array([part << 32 | n_bytes // _BLOCK_BYTES] * (j - i), pa.int64())
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].slice(i, j - i), "block": block, **columns})
                n_bytes += at[-1]

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, (
        "doc_id bigint, block bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string,"
        "pairs array<bigint>, times array<bigint>"))


def linked_counts(rows: DataFrame) -> DataFrame:
    """``rows`` of ``aligned`` without pairs, times and block, but with ``n_best`` and ``count_sum``.

    The count of a pair of ids is the number of rows that hold it.  ``count_sum``
    adds up the counts of all links of a row; ``n_best`` tells how many links
    have the highest count of their id on side A.  ``rows`` must be stored, as
    blocks change from run to run.

    Each block asks for its different pairs once, so pairs of all rows meet the
    counts without a row for each link.
    """
    asked = saved(rows.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("n")),
                  "token-pairs-of-blocks")
    counts = asked.groupBy("pair").agg(F.sum("n").alias("count"))
    # a window holds at most all ids of side B
    own_a: Column = F.shiftright("pair", _ID_BITS)
    counts = saved(counts.withColumn("best", F.max("count").over(Window.partitionBy(own_a)) == F.col("count")), "token-pairs")
    answers = asked.select("block", "pair").join(counts, "pair")
    kept = [name for name in rows.columns if name not in ("pairs", "times", "block")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name in kept)

    def look_up(texts: pa.Table, found: pa.Table) -> pa.Table:
        pair, count, best = (np.asarray(found[name]) for name in ("pair", "count", "best"))
        order = np.argsort(pair)
        pairs, times = texts["pairs"].combine_chunks(), np.asarray(texts["times"].combine_chunks().flatten())
        at = order[np.searchsorted(pair[order], np.asarray(pairs.flatten()))]
        ends = np.append(0, np.cumsum(np.asarray(pairs.value_lengths())))
        sums = [np.diff(np.append(0, np.cumsum(times * values[at]))[ends]) for values in (best.astype(np.int64), count)]
        return pa.table([*(texts[name] for name in kept), pa.array(sums[0]), pa.array(sums[1])], [*kept, "n_best", "count_sum"])

    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        look_up, f"{schema}, n_best bigint, count_sum bigint")
