"""Quality scores by nearest-neighbour voting in a latent-semantic space.

Texts become counts of hashed character n-grams, weighted and projected onto
the leading singular vectors of a bounded sample of labelled texts.  Every text
is compared with all texts of the sample, in blocks, and its nearest neighbours
vote with their similarity as weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.text import flat_utf8, slices

_BYTES_AT_ONCE = 1 << 20
_ROWS_AT_ONCE = 512
# n-grams of bytes and n-grams of character kinds have half of the places each
_HALF = 2048
_LATENT = 64


def _kinds() -> np.ndarray:
    """Kind of each byte: lower case, upper case, digit, part of a longer character; others are their own."""
    kinds = np.arange(256, dtype=np.uint32)
    kinds[ord("a"):ord("z") + 1] = ord("a")
    kinds[ord("A"):ord("Z") + 1] = ord("A")
    kinds[ord("0"):ord("9") + 1] = ord("0")
    kinds[128:] = 128
    return kinds


_KINDS = _kinds()


def _counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Logarithmic counts of the hashed n-grams of each text: one row per text."""
    n = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((n, 2 * _HALF), np.float32)
    row = np.repeat(np.arange(n), np.diff(offsets))
    inside = row[:-2] == row[2:]
    places = []
    for codes in (data.astype(np.uint32), _KINDS[data]):
        gram = (codes[:-2] | codes[1:-1] << 8 | codes[2:] << 16)[inside]
        places.append(row[:-2][inside] * 2 * _HALF + (gram * np.uint32(0x9E3779B1) >> np.uint32(21)) + len(places) * _HALF)
    counts = np.bincount(np.concatenate(places), minlength=n * 2 * _HALF).reshape(n, -1)
    return np.log1p(counts).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _blocks(texts: pa.Array):
    """Counts of the texts, some rows at a time."""
    data, offsets = flat_utf8(texts)
    for i, j in slices(offsets, _BYTES_AT_ONCE):
        for a in range(i, j, _ROWS_AT_ONCE):
            b = min(j, a + _ROWS_AT_ONCE)
            yield _counts(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])


def _packed_counts(texts: pa.Array) -> pa.Array:
    """The counts above zero of each text, and then their places."""
    rows = ((row, np.flatnonzero(row)) for block in _blocks(texts) for row in block)
    return pa.array([row[at].tobytes() + at.astype(np.uint16).tobytes() for row, at in rows], pa.binary())


def _unpacked_counts(packed: pa.ChunkedArray) -> np.ndarray:
    counts = np.zeros((len(packed), 2 * _HALF), np.float32)
    for row, value in zip(counts, packed):
        data = value.as_py()
        n = len(data) // 6
        row[np.frombuffer(data, np.uint16, n, 4 * n)] = np.frombuffer(data, np.float32, n)
    return counts


@dataclass(frozen=True)
class Voters:
    """The labelled sample in latent space; ``weights`` and ``axes`` bring other texts there."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def latent(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(counts * self.weights) @ self.axes)


def fit_voters(docs: DataFrame, labels: DataFrame, max_labelled: int = 3000) -> Voters:
    """Voters from documents (doc_id, text) and labels (doc_id, label), a label being 0 or 1.

    At most ``max_labelled`` labelled documents vote, a random choice by the
    hash of their id; this bounds what is collected and sent to the executors.
    Rows with a null id or label are left out.
    """
    chosen = (labels.select("doc_id", "label").dropna().dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "label", F.arrow_udf(_packed_counts, "binary")("text").alias("counts")).toArrow()
            .sort_by([("doc_id", "ascending"), ("counts", "ascending")]))
    weighted = _unpacked_counts(rows["counts"])
    weights = np.log((1 + len(weighted)) / (1 + np.count_nonzero(weighted, axis=0))).astype(np.float32) + np.float32(0.1)
    # in place and some rows at a time, as each copy of all counts takes 48 MB
    for start in range(0, len(weighted), _ROWS_AT_ONCE):
        weighted[start:start + _ROWS_AT_ONCE] = _unit(weighted[start:start + _ROWS_AT_ONCE] * weights)
    # leading right singular vectors, by subspace iteration from a fixed start
    axes = np.random.default_rng(0).standard_normal((2 * _HALF, _LATENT + 16)).astype(np.float32)
    for _ in range(6):
        axes, _ = np.linalg.qr(weighted.T @ (weighted @ axes))
    _, _, turn = np.linalg.svd(weighted @ axes, full_matrices=False)
    axes = (axes @ turn.T)[:, :_LATENT]
    return Voters(weights, axes, _unit(weighted @ axes), np.asarray(rows["label"]).astype(np.float32))


def quality_score(text: Column, voters: Voters, neighbours: int = 25, sharpness: float = 8.0) -> Column:
    """Likelihood (0 to 1) that ``text`` has label 1.

    The ``neighbours`` most similar labelled texts vote with their cosine to
    the power ``sharpness``.  A text like none of them, such as a null or empty
    one, has the mean of all labels, and 0.5 if there are none.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        prior = float(voters.labels.mean()) if len(voters.labels) else 0.5
        scores = [np.zeros(0)]
        for counts in _blocks(texts):
            if not len(voters.labels):
                scores.append(np.full(len(counts), prior))
                continue
            cosines = voters.latent(counts) @ voters.vectors.T
            k = min(neighbours, cosines.shape[1])
            nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            votes = np.maximum(np.take_along_axis(cosines, nearest, 1), 0).astype(np.float64) ** sharpness
            total = votes.sum(axis=1)
            agreed = (votes * voters.labels[nearest]).sum(axis=1)
            scores.append(np.where(total > 0, agreed / np.maximum(total, 1e-300), prior))
        return pa.array(np.clip(np.concatenate(scores), 0, 1))

    return score(text)
