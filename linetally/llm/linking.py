"""Linking texts whose shingle sets are much alike, and the groups that links form.

Candidates come from any method.  Sets are rebuilt from the texts of candidates
only.  A pair is compared only while its texts are in different groups, as just
the groups matter.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.storage import saved
from linetally.llm.text import flat_utf8, slices
from linetally.operators.common import join_spread
from linetally.operators.components import component_labels

# texts on either side that one task compares at once, and shingles that it counts at once
_BLOCK = 1000
_COLUMNS = 4096
# bytes of text that a task hashes at once
_TEXT_BYTES = 1 << 21
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x9E3779B97F4A7C15)


def _scattered(start: int, stop: int) -> np.ndarray:
    """A random but fixed 64-bit number for each of ``start`` .. ``stop`` - 1."""
    mixed = np.arange(start + 1, stop + 1, dtype=np.uint64) * _M2
    for shift in (30, 27):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * _M1
    return mixed ^ mixed >> np.uint64(31)


def _byte_values() -> np.ndarray:
    """A number for each byte: the same for A-Z as for a-z, and 0 for white space."""
    values = _scattered(0, 256)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[[0x20, *range(0x09, 0x0E)]] = 0
    return values


_BYTE_VALUES = _byte_values()


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some texts in UTF-8, and the offsets of each text's words.

    A hash adds up the value of each byte times a number for its place in the word.
    """
    values = _BYTE_VALUES[data]
    first = values != 0
    first[1:] &= values[:-1] == 0
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = values[begins] != 0
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    # white space after a word adds nothing
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    factors = _scattered(256, 256 + int(lengths.max())) | np.uint64(1)
    return np.add.reduceat(values[starts[0]:] * factors[place], starts - starts[0]), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the shingles of ``size`` words of each text, with A-Z in lower case."""
    sets = []
    data, offsets = flat_utf8(texts)
    for start, stop in slices(offsets, _TEXT_BYTES):
        hashes, ends = _word_hashes(data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start])
        mixed = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
        for step in range(size if len(mixed) else 0):
            mixed = ((mixed ^ mixed >> np.uint64(31)) * _M1 + hashes[step:step + len(mixed)]) * _M2
        mixed ^= mixed >> np.uint64(32)
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
            if b - a >= size:
                own = np.sort(mixed[a:b - size + 1])
                sets.append(own[np.append(True, own[1:] != own[:-1])])
            else:
                whole = hashlib.blake2b(hashes[a:b].tobytes(), digest_size=8).digest()
                sets.append(np.frombuffer(whole if b > a else b"", np.uint64))
    return sets


def candidate_sets(docs: DataFrame, candidates: DataFrame, shingle_words: int) -> DataFrame:
    """``doc, set``: the shingles of each text of ``docs`` (doc_id, text) that ``candidates`` (doc) name.

    Several texts with one id have several sets, and each of them can link the id.

    ``candidates`` are stored first, so that Spark knows their size.  It sends
    them to the texts while they are small, and both sides by id otherwise.
    """

    @F.arrow_udf("array<bigint>")
    def shingles(rows: pa.Array) -> pa.Array:
        return pa.array([np.sort(s.view(np.int64)) for s in shingle_sets(rows, shingle_words)], pa.list_(pa.int64()))

    ids = saved(candidates.distinct(), "candidate-texts")
    texts = docs.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("doc"))
    return saved(texts.select("doc", shingles("text").alias("set")), "candidate-shingles")


def linked_groups(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``doc, component`` of all ``sets`` after linking the candidate ``pairs`` (a, b) that are alike.

    At first each text is compared with one candidate only, which joins most
    texts of a group.  Then the pairs follow that are still apart.
    """
    groups = sets.select("doc", F.col("doc").alias("component")).distinct()
    first = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    groups = saved(merged_groups(groups, _alike(first, sets, percent)), "text-groups")
    return saved(merged_groups(groups, _alike(pairs_apart(pairs, groups), sets, percent).select("group_a", "group_b")), "text-groups")


def pairs_apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """``a, b, group_a, group_b`` of the ``pairs`` (a, b) whose texts are in different ``groups``."""
    for side in ("a", "b"):
        pairs = pairs.join(groups.toDF(side, f"group_{side}"), side)
    return pairs.where("group_a != group_b").select("a", "b", "group_a", "group_b")


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` (a, b and more) whose sets share at least ``percent`` of their union."""
    stored = saved(pairs, "text-pairs")
    others = sets.toDF("a", "set_a").join(stored.select("a").distinct(), "a", "left_semi")
    both = sets.toDF("b", "set_b").join(stored, "b").join(others, "a")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return saved(both.withColumn("shared", shared).where(
        100 * F.col("shared") >= percent * (F.size("set_a") + F.size("set_b") - F.col("shared"))).select(*pairs.columns), "text-links")


def merged_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (doc, component) after joining the groups that ``links`` name in pairs.

    Only the groups are traced, not their texts.
    """
    merged = component_labels(links, *links.columns).toDF("component", "merged")
    return join_spread(groups, merged, ["component"], "doc", how="left").select(
        "doc", F.coalesce("merged", "component").alias("component"))


def links_in_crowds(crowds: DataFrame, groups: DataFrame, sets: DataFrame, percent: int, least: int) -> DataFrame:
    """Links (guest, host) between groups within the pools of ``crowds`` (pool, doc) that have ``least`` texts or more.

    The texts outside the largest group of a pool are compared with all of it.
    """
    crowded = crowds.groupBy("pool").count().where(F.col("count") >= least).select("pool")
    members = saved(join_spread(crowds, crowded, ["pool"], "doc").join(groups, "doc").select("pool", "doc", "component"),
                    "text-crowds")
    main = (members.groupBy("pool", "component").count().groupBy("pool")
            .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("groups"))
            .where("groups > 1").select("pool", "main"))
    apart = saved(join_spread(members, main, ["pool"], "doc"), "text-crowds-apart")
    return links_in_pools(apart.where("component != main").drop("main"), apart.drop("main"), sets, percent)


def links_in_pools(guests: DataFrame, hosts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (guest, host) between the components of guests and hosts (pool, doc, component) of the same pool.

    Both sides come in blocks of bounded size, and each task compares one
    block of guests with one of hosts.
    """
    blocks = [side.groupBy("pool").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias(name))
              for side, name in ((guests, "guest_blocks"), (hosts, "host_blocks"))]
    blocks = saved(blocks[0].join(blocks[1], "pool"), "text-blocks")
    keys = ["pool", "guest_block", "host_block"]

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        rows = join_spread(side, blocks, ["pool"], "doc").join(sets, "doc")
        return rows.select(F.col("pool").alias("pool"), F.pmod(F.xxhash64("doc"), f"{own}_blocks").cast("int").alias(f"{own}_block"),
                           F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block"),
                           F.col("component").alias(own), F.col("set").alias(f"{own}_set")).groupBy(*keys)

    def compare(guests: pa.Table, hosts: pa.Table) -> pa.Table:
        linked = np.zeros((0, 2), np.int64)
        if len(guests) and len(hosts):
            one, other = np.asarray(guests["guest"]), np.asarray(hosts["host"])
            sizes, shared = _shared_shingles(guests["guest_set"], hosts["host_set"])
            union = sizes[0][:, None] + sizes[1] - shared
            at = np.nonzero((100 * shared >= percent * union) & (one[:, None] != other))
            linked = np.unique(np.stack([one[at[0]], other[at[1]]], axis=1), axis=0)
        return pa.table({"guest": pa.array(linked[:, 0]), "host": pa.array(linked[:, 1])})

    return saved(dealt(guests, "guest", "host").cogroup(dealt(hosts, "host", "guest"))
                 .applyInArrow(compare, "guest bigint, host bigint"), "text-group-links")


def _shared_shingles(*sides: pa.ChunkedArray) -> tuple[list[np.ndarray], np.ndarray]:
    """Sizes of the sets on both sides, and how many shingles each set of one side shares with each of the other."""
    sizes, rows, flat = [], [], []
    for side in sides:
        side = side.combine_chunks()
        sizes.append(np.asarray(side.value_lengths()).astype(np.int64))
        rows.append(np.repeat(np.arange(len(side)), sizes[-1]))
        flat.append(np.asarray(side.flatten()))
    common = np.intersect1d(*flat)
    columns = []
    for side in (0, 1):
        at = np.minimum(np.searchsorted(common, flat[side]), max(0, len(common) - 1))
        known = common[at] == flat[side] if len(common) else np.zeros(len(at), bool)
        order = np.argsort(at[known], kind="stable")
        columns.append((at[known][order], rows[side][known][order]))
    shared = np.zeros((len(sizes[0]), len(sizes[1])), np.float32)
    for start in range(0, len(common), _COLUMNS):
        parts = []
        for (column, row), size in zip(columns, sizes):
            a, b = np.searchsorted(column, [start, start + _COLUMNS])
            part = np.zeros((len(size), min(_COLUMNS, len(common) - start)), np.float32)
            part[row[a:b], column[a:b] - start] = 1
            parts.append(part)
        shared += parts[0] @ parts[1].T
    return sizes, shared.astype(np.int64)
