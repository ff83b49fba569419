"""Exact search for the vectors with the highest inner products.

Vectors hold integers.  Each component is a term whose postings are the values
of all vectors in it.  Queries and vectors meet in blocks; each block gives its
best vectors for each query, and these are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.operators.common import top_k_per_group

# Each side is copied for every block of the other; blocks of similar size need the fewest copies.
_VECTORS_PER_BLOCK = 6144
_QUERIES_PER_BLOCK = 4096
_QUERIES_AT_ONCE = 16


def scaled_vector(vector: Column, scale: float = 64.0) -> Column:
    """``floor(scale * x)`` of each component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(F.coalesce(finite, F.lit(False)),
                  F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(scale))))


def _matrix(vectors: pa.ListArray, width: int, dtype) -> np.ndarray:
    """One row per vector, filled up with zeros."""
    rows = np.zeros((len(vectors), width), dtype)
    rows[np.arange(width) < np.asarray(vectors.value_lengths())[:, None]] = vectors.flatten().to_numpy()
    return rows


def _best(queries: np.ndarray, own: np.ndarray, postings: np.ndarray, ids: np.ndarray,
          k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of the query, position of the vector and score of the ``k`` best vectors of each query but those of its ``own`` id.

    Terms come strongest first, and the range of a term's values bounds what it
    can add.  The first terms, without which no vector can reach the k-th score
    known so far, are essential: their postings are summed for all vectors.  The
    others are looked up only for vectors that can still reach it for a query.
    """
    low, high = postings.min(axis=1), postings.max(axis=1)
    least, most = np.minimum(queries * low, queries * high), np.maximum(queries * low, queries * high)
    # what the terms from each place on can add at most
    rest = np.cumsum(np.pad(most, ((0, 0), (0, 1)))[:, ::-1], axis=1)[:, ::-1]
    before = np.cumsum(np.pad(least, ((0, 0), (1, 0))), axis=1)

    # a first k-th score from some of the vectors
    bar = np.full((len(queries), 1), np.iinfo(np.int64).min if postings.dtype == np.int64 else -np.inf, postings.dtype)
    some = max(len(ids) // 8, k)
    if some < len(ids):
        score = np.where(own[:, None] == ids[:some], bar, queries @ postings[:, :some])
        bar = np.partition(score, some - k, axis=1)[:, some - k, None]
    essential = int((before + rest >= bar)[:, :-1].sum(axis=1).max())
    score = queries[:, :essential] @ postings[:essential]
    reach = np.flatnonzero((score + rest[:, essential, None] >= bar).any(axis=0))
    score = score[:, reach] + queries[:, essential:] @ postings[essential:, reach]

    row, at = np.nonzero((score >= bar) & (own[:, None] != ids[reach]))
    score, at = score[row, at], reach[at]
    # of equal scores the smaller ids; no more than k can matter
    order = np.lexsort((ids[at], -score, row))
    row, at, score = row[order], at[order], score[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], at[first], score[first]


def _search_block(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    found = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(vectors):
        sides = [side["vector"].combine_chunks() for side in (queries, vectors)]
        own, ids = np.asarray(queries["vec_id"]), np.asarray(vectors["vec_id"])
        width = max(1, *(pc.max(side.value_lengths()).as_py() for side in sides))
        # floating point numbers hold these sums exactly and multiply faster
        ends = pc.min_max(pa.chunked_array([side.flatten() for side in sides])).as_py()
        largest = max(abs(end or 0) for end in ends.values()) ** 2 * width
        dtype = np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64
        wanted, values = (_matrix(side, width, dtype) for side in sides)
        strength = np.abs(wanted).sum(axis=0, dtype=float) * (values.max(axis=0) - values.min(axis=0))
        order = np.argsort(-strength, kind="stable")
        wanted, values = wanted[:, order], values.T[order]
        for start in range(0, len(own), _QUERIES_AT_ONCE):
            some = slice(start, start + _QUERIES_AT_ONCE)
            row, at, score = _best(wanted[some], own[some], values, ids, k)
            found.append(np.stack([own[some][row], ids[at], score.astype(np.int64)]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), np.concatenate(found, axis=1))))


def _blocks(df: DataFrame, size: int) -> int:
    """Blocks of up to about ``size`` rows.  Only ids are read: rows that later drop out just leave blocks smaller."""
    return max(1, math.ceil(df.select("vec_id").count() / size))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query: (query_id, rank, vec_id, score), exactly.

    Both inputs hold (vec_id, vector), a vector being an array of bigint.  Rows
    with a null in either column take no part and equal rows count once.  A
    query is not compared with rows of its own id.  Equal scores rank by the
    smaller id.  Shorter vectors count as filled up with zeros.
    """
    blocks, query_blocks = _blocks(vectors, _VECTORS_PER_BLOCK), _blocks(queries, _QUERIES_PER_BLOCK)

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return df.select("vec_id", "vector").dropna().distinct().select(
            "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    left = dealt(queries, "query_block", query_blocks, "block", blocks)
    right = dealt(vectors, "block", blocks, "query_block", query_blocks)
    found = left.groupBy("query_block", "block").cogroup(right.groupBy("query_block", "block")).applyInArrow(
        lambda q, v: _search_block(q, v, k), "query_id bigint, vec_id bigint, score bigint")
    return top_k_per_group(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k).select(
        "query_id", "rank", "vec_id", "score")
