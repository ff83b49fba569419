"""Mixing sources to target weights.

Documents of a source are taken in the order of a random key, the hash of
their id.  Ranges of the key are summed per source and the sums added up, which
finds the range where the budget of the source ends.  Only that range is
sorted, to find the document where it ends.  The choice then needs no more
than one row per source beside the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.llm.text import free_name, words
from linetally.session import ensure_dataframe_checkpoint_dir

# The top 12 bits of the key make 4096 ranges per source.
_RANGE_SHIFT = 52
# A source with a third of all documents is joined in so many parts.
_PARTS = 32


def mixing_key(doc_id: Column, seed: int) -> Column:
    """Random but repeatable place of a document within its source."""
    return F.xxhash64(doc_id, F.lit(seed))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for rows of (source, size).

    Sources in code point order, null last, have the ``weights`` in turn.
    Together they get ``share`` times all sizes, in proportion to their
    weights, but none more than ``max_epochs`` times its own size.  What is cut
    off goes to the others by weight, until no target is above its limit.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                  (place % len(weights) + 1).cast("int")))
               .withColumn("limit", F.col("source_size") * float(max_epochs))
               .withColumn("budget", F.sum("source_size").over(everything) * float(share)))
    # the sources that reach their limit come first in this order; the others share what is left
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (F.col("budget") - before) / after
    sources = sources.withColumn("level", F.when(F.col("limit") / F.col("weight") > level, level))
    common = F.max("level").over(everything)
    return sources.withColumn("target", F.least(F.col("limit"), F.coalesce(common * F.col("weight"), "limit"))) \
        .select("source", "source_size", "target")


def source_cuts(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                max_epochs: float = 2.0) -> DataFrame:
    """Where each source's budget ends, for rows of (source, size, key).

    Next to the columns of ``source_targets``: ``epochs`` whole passes over the
    source, then all documents with a key below ``cut_key``, and ``cut_part`` of
    the ``cut_size`` words at that key.
    """
    targets = source_targets(sizes, weights, share, max_epochs)
    whole = F.round("target").cast("bigint")
    targets = targets.withColumn("epochs", F.floor(whole / F.greatest("source_size", F.lit(1)))) \
        .withColumn("rest", whole - F.col("epochs") * F.col("source_size"))
    ranges = sizes.groupBy("source", F.shiftright("key", _RANGE_SHIFT).alias("range")).agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    ends = (ranges.withColumn("upto", upto).join(targets.withColumnRenamed("source", "s"),
                                                  F.col("source").eqNullSafe(F.col("s")))
            .where((F.col("rest") < F.col("upto")) & (F.col("rest") >= F.col("upto") - F.col("words")))
            .select("s", "range", "source_size", "target", "epochs", (F.col("rest") - F.col("upto") + F.col("words")).alias("left")))
    # the documents of one range per source, by key; copies of an id share a key
    keys = (sizes.join(ends, F.col("source").eqNullSafe(F.col("s"))
                       & (F.shiftright("key", _RANGE_SHIFT) == F.col("range")))
            .groupBy("s", "source_size", "target", "epochs", "left", "key").agg(F.sum("size").alias("cut_size")))
    upto = F.sum("cut_size").over(Window.partitionBy("s").orderBy("key"))
    cuts = (keys.withColumn("upto", upto)
            .where((F.col("left") < F.col("upto")) & (F.col("left") >= F.col("upto") - F.col("cut_size")))
            .select("s", F.col("key").alias("cut_key"), "cut_size",
                    (F.col("left") - F.col("upto") + F.col("cut_size")).alias("cut_part")))
    return targets.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left").drop("s", "rest")


def _join_sources(rows: DataFrame, source: Column, key: Column, cuts: DataFrame, cut: str) -> DataFrame:
    """``rows`` with the row of ``cuts`` for their source as the struct ``cut``; each source is dealt over many tasks."""
    parts = cuts.select(F.struct(*cuts.columns).alias(cut), F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))).alias(f"{cut}_part"))
    return rows.join(parts, source.eqNullSafe(F.col(f"{cut}.source")) & (F.pmod(key, F.lit(_PARTS)) == F.col(f"{cut}_part")))


def words_taken(size: Column, key: Column) -> Column:
    """Words that the mix takes from a document, repeats counted, next to the columns of ``source_cuts``."""
    part = F.when(key < F.col("cut_key"), size).when(
        key == F.col("cut_key"), F.floor(F.col("cut_part") * size / F.col("cut_size"))).otherwise(0)
    return (F.col("epochs") * size + part).cast("bigint")


def mixture(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0,
            seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """What the mix takes from each row of ``docs``: (doc_id, size, source_size, target, taken).

    ``size`` counts the words of the text, 0 for a null or empty one.  A source
    gives exactly its target, rounded to a word: the document where the budget
    ends gives only a part.  Null sources together are one source.  Rows that
    share an id are taken alike.
    """
    ensure_dataframe_checkpoint_dir(docs.sparkSession)
    sizes = docs.select(
        docs[id_col].alias("doc_id"), docs[source_col].cast("string").alias("source"),
        F.size(words(docs[text_col])).cast("bigint").alias("size"), mixing_key(docs[id_col], seed).alias("key"),
    ).checkpoint()
    cuts = source_cuts(sizes, weights, share, max_epochs)
    joined = _join_sources(sizes, F.col("source"), F.col("key"), cuts, "cut").select("doc_id", "size", "key", "cut.*")
    return joined.select("doc_id", "size", "source_size", "target", words_taken(F.col("size"), F.col("key")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                    max_epochs: float = 2.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source") -> DataFrame:
    """The documents of the mix with all their columns, one row for each time that a document is taken.

    Documents stay whole: the one where a source's budget ends is taken in
    full.  Documents without words are not taken.
    """
    ensure_dataframe_checkpoint_dir(docs.sparkSession)
    size, key = F.size(words(docs[text_col])).cast("bigint"), mixing_key(docs[id_col], seed)
    sizes = docs.select(docs[source_col].cast("string").alias("source"), size.alias("size"), key.alias("key"))
    cuts = source_cuts(sizes.checkpoint(), weights, share, max_epochs)
    cut = free_name(docs, "mixing_cut")
    full = F.when(key <= F.col(f"{cut}.cut_key"), 1).otherwise(0)
    full = F.when((key == F.col(f"{cut}.cut_key")) & (F.col(f"{cut}.cut_part") == 0), 0).otherwise(full)
    times = F.when(size > 0, F.col(f"{cut}.epochs") + full).otherwise(0).cast("int")
    return (_join_sources(docs, docs[source_col].cast("string"), key, cuts, cut)
            .withColumn(cut, F.explode(F.array_repeat(F.lit(1), times))).select(*[docs[c] for c in docs.columns]))
