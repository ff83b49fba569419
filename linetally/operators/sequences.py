"""DNA sequence operators: k-mer counts, sequence checks and composition.

A k-mer is an overlapping substring of k characters of one line; k-mers
never span two lines.  The plain counts take characters as they are (no
case folding, no skipping of N, header lines or carriage returns), exactly
as the historical count job did.  ``acgt_kmer_counts``,
``canonical_kmer_counts`` and the 21-mer queries clean the sequence first:
header lines skipped, upper-cased, a trailing carriage return removed, only
k-mers over A, C, G, T.

All k-mer lengths of one job come from a single scan: the per-length
arrays are concatenated and exploded once, then counted with partial
aggregation (there are at most 336 distinct 2- to 4-mers over ACGT, so the
shuffle stays tiny however large the input).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.kmers import (
    LONGEST_NUMBERED, acgt_kmer_array, acgt_kmers_of_lengths, canonical_kmer_numbers, kmers_of_lengths,
)
from linetally.operators.common import check_positive_int, once_per_line
from linetally.operators.frequent import frequent_items

DEFAULT_KS = (2, 3, 4)
HEADER_PREFIX = ">"
# numbered k-mers are counted in two to the power of so many parts
_PART_BITS = 11


def kmers(df: DataFrame, col: str = "line", ks: Iterable[int] = DEFAULT_KS,
          keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per k-mer occurrence: ``keep`` columns and ``kmer``."""
    return df.select(*keep, F.explode(kmers_of_lengths(F.col(col), ks)).alias("kmer"))


def kmer_counts(df: DataFrame, col: str = "line", ks: Iterable[int] = DEFAULT_KS) -> DataFrame:
    """``kmer, n`` over all lengths in ``ks``; unseen k-mers get no row."""
    return kmers(df, col, ks).groupBy("kmer").agg(F.count(F.lit(1)).alias("n"))


def kmer_counts_by_sample(df: DataFrame, col: str = "line", ks: Iterable[int] = DEFAULT_KS) -> DataFrame:
    """``sample, kmer, n``."""
    return kmers(df, col, ks, keep=("sample",)).groupBy("sample", "kmer").agg(F.count(F.lit(1)).alias("n"))


def kmer_counts_by_k(df: DataFrame, col: str = "line", ks: Iterable[int] = DEFAULT_KS) -> DataFrame:
    """``k, kmer, n, share``: share is n over all k-mer occurrences of the same length.

    The per-length totals have one row per requested length, a bound known
    before the job runs, so they are broadcast to the counts.
    """
    ks = tuple(ks)
    counts = kmer_counts(df, col, ks).withColumn("k", F.length("kmer").cast("int"))
    totals = counts.groupBy("k").agg(F.sum("n").alias("total"))
    joined = counts.join(F.broadcast(totals), "k")
    return joined.select("k", "kmer", "n", (F.col("n") / F.col("total")).alias("share"))


def all_acgt_kmers(spark, ks: Iterable[int] = DEFAULT_KS) -> DataFrame:
    """``k, kmer``: every string over A, C, G, T of each length in ``ks``.

    Built from ``range(4**k)``: the base-4 digits of each number, padded to
    k, with 0-3 read as A, C, G, T.
    """
    parts = []
    for k in sorted(set(ks)):
        digits = F.lpad(F.conv(F.col("id").cast("string"), 10, 4), k, "0")
        parts.append(spark.range(4 ** k).select(F.lit(k).alias("k"), F.translate(digits, "0123", "ACGT").alias("kmer")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_kmers(df: DataFrame, col: str = "line", ks: Iterable[int] = DEFAULT_KS) -> DataFrame:
    """``k, kmer``: strings over upper-case A, C, G, T of each length in ``ks`` never seen.

    Only upper-case ACGT k-mers can remove a candidate, so the observed side
    is reduced to distinct ACGT k-mers first: at most sum(4**k) rows, which is
    what makes broadcasting it safe.
    """
    ks = tuple(sorted(set(ks)))
    seen = df.select(F.explode(acgt_kmers_of_lengths(F.col(col), ks)).alias("kmer")).distinct()
    candidates = all_acgt_kmers(df.sparkSession, ks)
    return candidates.join(F.broadcast(seen), "kmer", "left_anti").select("k", "kmer")


def line_kind(line: Column) -> Column:
    """First problem of a sequence line that is not plain upper-case A, C, G, T."""
    return (F.when(F.length(line) == 0, "empty")
            .when(line.startswith(HEADER_PREFIX), "header")
            .when(line.rlike("[acgtn]"), "masked")
            .when(line.contains("N"), "gap")
            .when(line.rlike(r"[\p{L}&&[^ACGTN]]"), "ambiguous")
            .otherwise("other"))


def sequence_line_check(df: DataFrame, col: str = "line") -> DataFrame:
    """``line_id, sample, kind, n_other`` for empty lines and lines with a non-ACGT character."""
    line = F.col(col)
    flagged = df.where((F.length(line) == 0) | line.rlike("[^ACGT]"))
    return flagged.select(
        "line_id", "sample", line_kind(line).alias("kind"),
        F.length(F.translate(line, "ACGT", "")).cast("int").alias("n_other"),
    )


def _count_of(line: Column, chars: str) -> Column:
    # code points of ``line`` that are in ``chars``
    return (F.length(line) - F.length(F.translate(line, chars, ""))).cast("bigint")


def base_composition(df: DataFrame, col: str = "line") -> DataFrame:
    """Per sample: counts of A, C, G, T, N (any case), other characters and GC fraction.

    Header lines are skipped.
    """
    line = F.col(col)
    per_line = df.where(~line.startswith(HEADER_PREFIX)).select(
        "sample",
        _count_of(line, "Aa").alias("a"), _count_of(line, "Cc").alias("c"),
        _count_of(line, "Gg").alias("g"), _count_of(line, "Tt").alias("t"),
        _count_of(line, "Nn").alias("n"), F.length(line).cast("bigint").alias("chars"),
    )
    agg = per_line.groupBy("sample").agg(*[F.sum(c).alias(c) for c in ("a", "c", "g", "t", "n", "chars")])
    acgt = F.col("a") + F.col("c") + F.col("g") + F.col("t")
    return agg.select(
        "sample", "a", "c", "g", "t", "n",
        (F.col("chars") - acgt - F.col("n")).alias("other"),
        F.when(acgt > 0, (F.col("c") + F.col("g")) / acgt).alias("gc"),
    )


def cleaned_sequence(df: DataFrame, col: str = "line") -> DataFrame:
    """Sequence lines without headers, upper-cased, a trailing CR removed; column ``seq``."""
    line = F.col(col)
    keep = [c for c in df.columns if c != col]
    return df.where(~line.startswith(HEADER_PREFIX)).select(
        *keep, F.regexp_replace(F.upper(line), r"\r\z", "").alias("seq"))


def acgt_kmer_counts(df: DataFrame, col: str = "line", ks: Iterable[int] = DEFAULT_KS) -> DataFrame:
    """``kmer, n`` over cleaned sequence: only k-mers made of A, C, G, T."""
    seq = cleaned_sequence(df.select(col), col)
    occ = seq.select(F.explode(acgt_kmers_of_lengths(F.col("seq"), ks)).alias("kmer"))
    return occ.groupBy("kmer").agg(F.count(F.lit(1)).alias("n"))


def acgt_kmer_counts_by_sample(df: DataFrame, col: str = "line", ks: Iterable[int] = DEFAULT_KS) -> DataFrame:
    """``sample, kmer, n`` over cleaned sequence: only k-mers made of A, C, G, T, per sample."""
    seq = cleaned_sequence(df.select("sample", col), col)
    occ = seq.select("sample", F.explode(acgt_kmers_of_lengths(F.col("seq"), ks)).alias("kmer"))
    return occ.groupBy("sample", "kmer").agg(F.count(F.lit(1)).alias("n"))


def reverse_complement(kmer: Column) -> Column:
    """The k-mer read on the other strand: reversed, with A<->T and C<->G swapped."""
    return F.reverse(F.translate(kmer, "ACGT", "TGCA"))


def canonical_kmer_counts(df: DataFrame, col: str = "line", ks: Iterable[int] = DEFAULT_KS) -> DataFrame:
    """``kmer, n`` over cleaned sequence, each k-mer merged with its reverse complement.

    A k-mer and its reverse complement are the same site read on the two
    strands; both are counted under the smaller of the two in byte order, so
    the counts do not depend on which strand was sequenced.
    """
    seq = cleaned_sequence(df.select(col), col)
    occ = seq.select(F.explode(acgt_kmers_of_lengths(F.col("seq"), ks)).alias("kmer"))
    canonical = F.least(F.col("kmer"), reverse_complement(F.col("kmer")))
    return occ.groupBy(canonical.alias("kmer")).agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_kmers_by_sample(df: DataFrame, col: str = "line", k: int = 21) -> DataFrame:
    """``sample, est_distinct``: HyperLogLog estimate of distinct cleaned k-mers per sample."""
    seq = cleaned_sequence(df.select("sample", col), col)
    occ = seq.select("sample", F.explode(acgt_kmer_array(F.col("seq"), k)).alias("kmer"))
    return occ.groupBy("sample").agg(F.hll_sketch_estimate(F.hll_sketch_agg("kmer", F.lit(12))).alias("est_distinct"))


def frequent_kmers(df: DataFrame, col: str = "line", k: int = 21, support: float = 0.0001) -> DataFrame:
    """``kmer, est_n``: cleaned k-mers holding at least ``support`` of all occurrences.

    Uses ``operators.frequent.frequent_items``: a bucket count first, then
    exact counts of the k-mers in heavy buckets only, so the rare k-mers that
    make up most of a genome are never shuffled one by one.
    """
    seq = cleaned_sequence(df.select(col), col)
    occ = seq.select(F.explode(acgt_kmer_array(F.col("seq"), k)).alias("kmer"))
    return frequent_items(occ, "kmer", support)


def kmer_spectrum(df: DataFrame, col: str = "line", k: int = 21) -> DataFrame:
    """``occurrences, kmers``: how many different k-mers occur once, twice and so on.

    A k-mer and its reverse complement are one.  ``k`` must be odd, so that no
    k-mer is its own reverse complement.  K-mers that fit into 64 bits are
    scattered over parts, many numbers in a row, and each part is counted alone.
    """
    if check_positive_int(k, "k") % 2 == 0:
        raise ValueError(f"k must be odd, got {k!r}")

    if k > LONGEST_NUMBERED:
        counts = canonical_kmer_counts(df, col, ks=(k,))
        return counts.groupBy(F.col("n").alias("occurrences")).agg(F.count(F.lit(1)).alias("kmers"))

    def scattered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # an odd factor keeps different numbers apart and spreads them evenly
            mixed = canonical_kmer_numbers(batch["seq"].to_pylist(), k).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            kmers, n = np.unique(mixed, return_counts=True)
            parts, starts = np.unique(kmers >> np.uint64(64 - _PART_BITS), return_index=True)
            ends = [*starts[1:], len(kmers)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts.astype(np.int32)),
                 *(pa.array([values[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()) for values in (kmers, n))],
                ["part", "kmers", "n"])

    def counted(rows: pa.Table) -> pa.Table:
        kmers, n = (np.frombuffer(b"".join(rows[name].to_pylist()), np.int64) for name in ("kmers", "n"))
        order = np.argsort(kmers)
        starts = np.flatnonzero(np.diff(kmers[order], prepend=~kmers[order[0]]))
        occurrences, found = np.unique(np.add.reduceat(n[order], starts), return_counts=True)
        return pa.table({"occurrences": occurrences, "kmers": found})

    packed = cleaned_sequence(df.select(col), col).mapInArrow(scattered, "part int, kmers binary, n binary")
    return packed.groupBy("part").applyInArrow(counted, "occurrences bigint, kmers bigint").groupBy("occurrences").agg(
        F.sum("kmers").alias("kmers"))


def sequence_records(df: DataFrame, lines_per_block: int = 1 << 16) -> DataFrame:
    """``sample, record_no, header, sequence``: whole records from ``sample, line_no, line_id, line``.

    A line that starts with '>' opens a record, numbered from 1 in each sample.
    Lines before the first one are record 0, without a header.  A trailing
    carriage return is not part of a line.  Each line id counts once.

    Headers are counted per block of line numbers first, so that a large sample
    is numbered in many tasks.  Only the lines of one record come together.
    The count reads the lines once more, but moves none of their text.
    """
    lines = once_per_line(df.select("sample", "line_no", "line_id", "line")).select(
        "sample", "line_no", "line_id", F.regexp_replace("line", r"\r\z", "").alias("line"),
        F.floor(F.col("line_no") / lines_per_block).alias("block"))
    opens = F.col("line").startswith(HEADER_PREFIX).cast("bigint")
    earlier = Window.partitionBy("sample").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    without_text = once_per_line(df.select("sample", "line_no", "line_id", opens.alias("opens")))
    blocks = without_text.groupBy("sample", F.floor(F.col("line_no") / lines_per_block).alias("block")).agg(
        F.sum("opens").alias("headers")).select(
        "sample", "block", F.coalesce(F.sum("headers").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("sample", "block").orderBy("line_no", "line_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    numbered = lines.withColumn("record_no", F.sum(opens).over(within)).join(blocks, ["sample", "block"]).select(
        "sample", (F.col("record_no") + F.col("before")).alias("record_no"), "line_no", "line_id", "line")
    is_header = F.col("line").startswith(HEADER_PREFIX)
    parts = F.array_sort(F.collect_list(F.when(~is_header, F.struct("line_no", "line_id", "line"))))
    return numbered.groupBy("sample", "record_no").agg(
        F.max(F.when(is_header, F.substring("line", 2, 2 ** 31 - 1))).alias("header"),
        F.array_join(F.transform(parts, lambda part: part["line"]), "").alias("sequence"))
