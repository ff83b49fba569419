"""Groups of near-duplicate texts, found with a forest of sorted MinHash signatures.

A text is the set of its word shingles.  Texts with equal sets are one from the
start.  Every distinct set has one signature per tree.  Sorting all signatures
of a tree puts similar sets side by side: the next ones in that order share the
longest prefixes that the region offers, deep where many texts are alike and
shallow elsewhere.  These neighbours are candidates, and their full sets are
compared.  Then groups in which close texts turned out unlike are compared as a
whole.  In the end, where more texts share a long prefix than were taken as
neighbours, all of them that are still apart are compared, so that no link is
lost in a crowd of texts that are almost alike.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.linking import (
    candidate_sets, linked_groups, links_in_crowds, links_in_pools, merged_groups, pairs_apart, shingle_sets,
)
from linetally.llm.storage import saved
from linetally.operators.common import join_spread

_TREES = 24
# minimum hashes in each signature, and how many of them neighbours must share
_DEPTH = 6
_LEAST_DEPTH = 3
# how many of the next signatures in each order are candidates
_NEIGHBOURS = 2
# minimum hashes that all texts of a crowd share; two texts at 80 % share so many in some tree but for 1 in 10,000
_CROWD_DEPTH = 5
_SALTS = 16
_SHINGLES_AT_ONCE = 1 << 19
_FACTORS = np.random.default_rng(20).integers(1, 2 ** 63, _TREES * _DEPTH, np.uint64) * np.uint64(2) + np.uint64(1)


def _signatures(sets: list[np.ndarray]) -> list[list[bytes]]:
    """Signature of each non-empty set in each tree, as bytes that sort like their minimum hashes."""
    out, start = [], 0
    while start < len(sets):
        stop, total = start, 0
        while stop < len(sets) and (stop == start or total + len(sets[stop]) <= _SHINGLES_AT_ONCE):
            total += len(sets[stop])
            stop += 1
        ends = np.cumsum([0] + [len(s) for s in sets[start:stop]])
        flat = np.concatenate(sets[start:stop])
        least = np.stack([np.minimum.reduceat((flat * f >> np.uint64(32)).astype(np.uint32), ends[:-1]) for f in _FACTORS])
        packed = np.ascontiguousarray(least.T).astype(">u4").tobytes()
        width = 4 * _DEPTH
        out += [[packed[at + t * width:at + (t + 1) * width] for t in range(_TREES)]
                for at in range(0, len(packed), _TREES * width)]
        start = stop
    return out


def _sketch(text: Column, size: int) -> Column:
    """Size, digest and signatures of a shingle set; digest and signatures are null if it is empty."""

    @F.arrow_udf("struct<n:bigint,digest:binary,signatures:array<binary>>")
    def run(rows: pa.Array) -> pa.Array:
        sets = shingle_sets(rows, size)
        signatures = iter(_signatures([s for s in sets if len(s)]))
        return pa.array([{"n": len(s), "digest": hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None,
                          "signatures": next(signatures) if len(s) else None} for s in sets],
                        pa.struct([("n", pa.int64()), ("digest", pa.binary()), ("signatures", pa.list_(pa.binary()))]))

    return run.asNondeterministic()(text)


def _neighbours(batches):
    """Pairs of close rows (tree, signature, doc) of a sorted partition."""
    carried = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([carried, table]).combine_chunks() if carried is not None else table
        tree = np.asarray(table["tree"])
        doc = np.asarray(table["doc"])
        words_ = np.frombuffer(b"".join(table["signature"].to_pylist()), ">u4").reshape(len(doc), _DEPTH)
        new = len(doc) - batch.num_rows
        for step in range(1, _NEIGHBOURS + 1):
            if len(doc) <= step:
                break
            same = (words_[:-step] == words_[step:]) & (tree[:-step] == tree[step:])[:, None]
            prefix = np.logical_and.accumulate(same, axis=1).sum(axis=1)
            # pairs within the carried rows were given before
            take = (prefix >= _LEAST_DEPTH) & (np.arange(step, len(doc)) >= new)
            one, other = doc[:-step][take], doc[step:][take]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(one, other)), pa.array(np.maximum(one, other))], ["a", "b"])
        carried = table.slice(max(0, len(doc) - _NEIGHBOURS))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row (doc_id, text) of ``docs``.

    Words are compared with A-Z in lower case.  A text shorter than a shingle
    is one shingle as a whole.  Two texts are linked if their shingle sets share
    at least ``percent`` of their union, and ``component_id`` is the smallest id
    that links lead to.  ``kept`` marks the document of that id.  A null or
    blank text is linked with nothing.  Rows with equal ids stay apart but for
    what their texts have in common.  A row with a null id is a group of its
    own, of id null, and is kept.
    """
    sketches = saved(docs.select("doc_id", _sketch(F.col("text"), shingle_words).alias("s"))
                     .select("doc_id", "s.*"), "near-duplicate-sketches")
    sets = saved(sketches.where(F.col("doc_id").isNotNull() & F.col("digest").isNotNull()).groupBy("digest").agg(
        F.min("doc_id").alias("doc"), F.count("*").alias("copies"), F.min_by("signatures", "doc_id").alias("signatures")),
        "near-duplicate-sets")
    signed = sets.select("doc", F.posexplode("signatures").alias("tree", "signature"))
    ordered = signed.repartitionByRange("tree", "signature", "doc").sortWithinPartitions("tree", "signature", "doc")
    pairs = saved(ordered.mapInArrow(_neighbours, "a bigint, b bigint").where("a < b").distinct(),
                  "near-duplicate-pairs")
    crowds = signed.select(F.xxhash64("tree", F.substring("signature", 1, 4 * _CROWD_DEPTH)).alias("pool"), "doc")
    labels = _linked(docs, pairs, crowds, shingle_words, percent)

    # only sets with copies or links have a component other than their own document
    grouped = (sets.join(labels, "doc", "left").select(
        F.col("digest").alias("set"), F.coalesce("component", "doc").alias("component"), "copies", "doc")
        .where((F.col("copies") > 1) | (F.col("component") != F.col("doc")))
        .select("set", "component", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt")))
    salted = sketches.select("doc_id", "n", "digest", F.pmod(F.hash("doc_id"), F.lit(_SALTS)).alias("own_salt"))
    found = salted.join(grouped, (F.col("digest") == F.col("set")) & (F.col("own_salt") == F.col("salt")), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def _linked(docs: DataFrame, pairs: DataFrame, crowds: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(doc, component) of all candidates, from their pairs (a, b) and the texts (pool, doc) that share a prefix."""
    sets = candidate_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc")), shingle_words)
    groups = linked_groups(pairs, sets, percent)
    groups = saved(merged_groups(groups, _links_between_groups(pairs, groups, sets, percent)), "near-duplicate-labels")
    return merged_groups(groups, links_in_crowds(crowds, groups, sets, percent, _NEIGHBOURS + 2))


def _links_between_groups(pairs: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (guest, host) between groups that have a candidate pair, which is close but not linked.

    Another text of the larger group may still be linked with one of the
    smaller.  All texts of the smaller group are compared with all of the larger.
    """
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    members = saved(join_spread(groups, sizes, ["component"], "doc").select("doc", "component", "size"),
                    "near-duplicate-groups")
    contacts = pairs_apart(pairs, groups).select("group_a", "group_b").distinct()
    for side in ("a", "b"):
        contacts = contacts.join(sizes.toDF(f"group_{side}", f"size_{side}"), f"group_{side}")
    a, b = (F.struct(F.col(f"size_{side}").alias("size"), F.col(f"group_{side}").alias("group")) for side in "ab")
    # two single texts have been compared already
    contacts = (contacts.where("size_a + size_b > 2")
                .select(F.least(a, b).alias("small"), F.greatest(a, b).alias("large")).distinct()
                .select(F.col("small.group").alias("component"), F.col("large.group").alias("pool")))
    contacts = saved(contacts, "near-duplicate-contacts")
    guests = members.join(contacts, "component").select("pool", "doc", "component")
    hosts = join_spread(members, contacts.select(F.col("pool").alias("component")).distinct(), ["component"], "doc").select(
        F.col("component").alias("pool"), "doc", "component")
    return links_in_pools(guests, hosts, sets, percent)
