"""Exact similarity join of texts by their word shingles, light and heavy sets apart.

Two alike sets of n shingles at most lack a fixed share of n in each other.
With all shingles in one order, rare ones first, they therefore meet among the
first ones of both, and in two shingles if one more is taken.  Sets up to a
boundary are light: every pair of their first shingles is a key, and light sets
meet where they have a key in common.  Heavy sets scan the lists of all sets
that hold one of their first shingles.  The boundary is the size that makes both
together cheapest.  Lists that many sets are in are neither scanned nor paired:
their texts are linked along the list and then compared by groups.

No alike pair can be missed.  Small tables of how many shingles fall into each
of 256 buckets, or of 1,024 for long sets, then show how many two sets can share
at most.  The candidates that are left are compared by their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.llm.linking import candidate_sets, linked_groups, links_in_crowds, merged_groups, shingle_sets
from linetally.llm.storage import saved
from linetally.operators.common import join_spread

# shingles of so many texts come last in the order; the most frequent ones, up to 16 MB, are sent to all tasks
_FREQUENT = 64
_MOST_FREQUENT = 2_000_000
# sets in a list up to this length meet one by one
_LONG_LIST = 128
_LARGEST_LIGHT = 1000
# sets beyond this size have more buckets
_LONG_SET = 1024
_PAIRS_AT_ONCE = 1000


def _frequent_shingles(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending shingles that many texts share, and roughly in how many they are.

    Each task only reports shingles that it meets twice in a batch.  The order
    of shingles affects the cost of the join, not its result.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch["text"], size)
            values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
            often = counts > 1
            yield pa.RecordBatch.from_pydict({"shingle": pa.array(values[often].view(np.int64)), "n": pa.array(counts[often])})

    found = (texts.mapInArrow(repeated, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= _FREQUENT).orderBy(F.col("n").desc(), "shingle").limit(_MOST_FREQUENT).toArrow())
    values = np.asarray(found["shingle"]).view(np.uint64)
    order = np.argsort(values)
    return values[order], np.asarray(found["n"])[order]


def _first_shingles(shingles: np.ndarray, n: int, frequent: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The first ``n`` of a sorted set in the order of all shingles: rare ones, then frequent ones by their count."""
    if not n or not len(frequent):
        return shingles[:n]
    at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
    often = frequent[at] == shingles
    last = shingles[often][np.argsort(counts[at[often]], kind="stable")]
    return np.concatenate([shingles[~often], last])[:n]


def _buckets(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each bucket, up to 255.  Long sets would fill few buckets all alike and have more."""
    buckets = 256 if len(shingles) <= _LONG_SET else 1024
    return np.minimum(np.bincount((shingles & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets), 255).astype(np.uint8).tobytes()


def _merged_buckets(tables: pa.Array, buckets: int, merged: int) -> np.ndarray:
    """A row of ``merged`` buckets for each table of ``buckets``."""
    rows = np.frombuffer(b"".join(tables.to_pylist()), np.uint8).reshape(-1, buckets // merged, merged)
    return np.minimum(rows.sum(axis=1, dtype=np.uint16), 255)


def _most_shared(one: pa.Array, other: pa.Array) -> np.ndarray:
    """How many shingles the sets of each pair of bucket tables can share at most."""
    most = np.zeros(len(one), np.int64)
    sizes = np.stack([np.asarray(pc.binary_length(side)) for side in (one, other)], axis=1)
    for size in np.unique(sizes, axis=0):
        rows = np.flatnonzero((sizes == size).all(axis=1))
        for start in range(0, len(rows), _PAIRS_AT_ONCE):
            some = rows[start:start + _PAIRS_AT_ONCE]
            least = np.minimum(*(_merged_buckets(side.take(pa.array(some)), n, size.min()) for side, n in zip((one, other), size)))
            # a full bucket may hold any number
            most[some] = np.where((least == 255).any(axis=1), 1 << 31, least.sum(axis=1, dtype=np.int64))
    return most


def _can_be_alike(a: Column, b: Column, percent: int) -> Column:
    """Whether two sets (struct of ``n`` and ``buckets``) can share ``percent`` of their union."""

    @F.arrow_udf("bigint")
    def most_shared(one: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array(_most_shared(one, other))

    least, both = F.least(a["n"], b["n"]), a["n"] + b["n"]
    shared = F.least(least, most_shared(a["buckets"], b["buckets"]))
    return 100 * shared >= percent * (both - shared)


def _candidates(members: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of possibly alike sets, and the texts (list, doc) of long lists.

    ``members`` has a row (shingle, doc, n, spare, length) for each of the first
    shingles of a set of n that is in a list of more than one.  Alike sets also
    meet without their ``spare`` shingles, which only pairs of shingles need.
    """
    short = F.col("length") <= _LONG_LIST
    sizes = (members.where(F.col("n") <= _LARGEST_LIGHT).groupBy("doc", "n").agg(
        (F.count("*") * (F.count("*") - 1) / 2).alias("keys"), F.sum(F.when(short, F.col("length")).otherwise(1)).alias("scanned"))
        .groupBy("n").agg(F.sum("keys").alias("keys"), F.sum("scanned").alias("scanned")).orderBy("n").collect())
    # what light sets up to each size cost more than as heavy ones
    extra = np.cumsum([0.0] + [row.keys - row.scanned for row in sizes])
    boundary = [0, *(row.n for row in sizes)][int(np.argmin(extra))]
    # sets so small that one common shingle can do have no pair of shingles to meet by
    heavy = (F.col("n") > boundary) | (percent * F.col("n") <= 100)

    # the rarer shingle of a pair comes first; if even its list is long, the sets meet there
    light = members.where(~heavy).groupBy("doc", "n").agg(F.array_sort(F.collect_set(F.struct("length", "shingle"))).alias("own"))
    keys = light.select("doc", "n", F.posexplode("own").alias("at", "rarer"), "own").where(F.col("rarer.length") <= _LONG_LIST).select(
        "doc", "n", F.explode(F.transform(F.slice("own", F.col("at") + 2, F.size("own")),
                                          lambda other: F.xxhash64("rarer.shingle", other["shingle"]))).alias("list"))
    lists = members.where(short & ~F.col("spare")).select("doc", "n", F.col("shingle").alias("list"), heavy.alias("heavy"))

    def met(one: DataFrame, other: DataFrame) -> DataFrame:
        similar_size = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
        return one.withColumnsRenamed({"doc": "a", "n": "n_a"}).join(
            other.withColumnsRenamed({"doc": "b", "n": "n_b"}), "list").where(similar_size)

    scanned = met(lists.where("heavy").drop("heavy"), lists).where("a < b or (a > b and not heavy)")
    pairs = met(keys, keys).where("a < b").select("a", "b").unionByName(scanned.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    return pairs, members.where(~short & ~F.col("spare")).select(F.col("shingle").alias("list"), "doc")


def shingle_join(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row (doc_id, text) of ``docs``.

    Words are compared with A-Z in lower case.  A text shorter than a shingle
    is one shingle as a whole; a null or blank one has none and is linked with
    nothing.  Two texts are linked if their sets share at least ``percent`` of
    their union, and ``component_id`` is the smallest id that links lead to.
    Several texts with one id are one node of the links.  A row without an id
    is a group of its own, of id null.
    """
    frequent, counts = _frequent_shingles(docs.select("text"), shingle_words)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch["text"], shingle_words)
            # what an alike set can lack, and two more; none if even a set with one shingle more is not alike
            n_first = [len(s) * (100 - percent) // 100 + 2 if percent * (len(s) + 1) <= 100 * len(s) else 0 for s in sets]
            first = [_first_shingles(s, n, frequent, counts).view(np.int64) for s, n in zip(sets, n_first)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                "first": pa.array(first, pa.list_(pa.int64())), "buckets": pa.array(list(map(_buckets, sets)), pa.binary())})

    sketches = saved(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        sketch, "doc_id bigint, n bigint, digest binary, first array<bigint>, buckets binary"), "shingle-sketches")
    copies = saved(sketches.where("doc_id is not null and digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("doc"), F.count("*").alias("copies")), "shingle-sets")
    firsts = sketches.select("digest", "doc_id", "n", "first").join(
        copies.select("digest", F.col("doc").alias("doc_id")), ["digest", "doc_id"]).select(
        F.col("doc_id").alias("doc"), "n", F.posexplode("first").alias("at", "shingle")).select(
        "doc", "n", "shingle", (100 * F.col("at") > (100 - percent) * F.col("n")).alias("spare"))
    # a window moves the first shingles once; counting and joining them would move them three times
    members = saved(firsts.withColumn("length", F.count("*").over(Window.partitionBy("shingle"))).where("length > 1"), "shingle-members")

    near, long = _candidates(members, percent)
    crowds = saved(long.select(F.col("list").alias("pool"), "doc").distinct(), "shingle-crowds")
    along = join_spread(crowds, crowds.groupBy("pool").agg(F.min("doc").alias("a")), ["pool"], "doc").select(
        "a", F.col("doc").alias("b")).where("a != b")
    pairs = saved(near.unionByName(along).distinct(), "shingle-pairs")
    for side in ("a", "b"):
        sizes = sketches.join(copies.select("digest", F.col("doc").alias("doc_id")), ["digest", "doc_id"]).select(
            F.col("doc_id").alias(side), F.struct("n", "buckets").alias(f"set_{side}"))
        pairs = pairs.join(sizes, side)
    pairs = saved(pairs.where(_can_be_alike(F.col("set_a"), F.col("set_b"), percent)).select("a", "b").distinct(), "shingle-pairs")
    texts = pairs.select(F.explode(F.array("a", "b")).alias("doc")).unionByName(crowds.select("doc"))
    sets = candidate_sets(docs, texts, shingle_words)
    groups = linked_groups(pairs, sets, percent)
    groups = merged_groups(groups, links_in_crowds(crowds, groups, sets, percent, 2))

    # only sets with copies or links have a component other than their own document
    grouped = copies.join(groups, "doc", "left").select("digest", "doc", "copies", F.coalesce("component", "doc").alias("component"))
    grouped = saved(grouped.where("copies > 1 or component != doc").select("digest", "component"), "shingle-groups")
    found = join_spread(sketches.select("doc_id", "n", "digest"), grouped, ["digest"], "doc_id", how="left")
    return found.select("doc_id", F.col("n").alias("n_shingles"),
                        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
