"""Queries over the DNA sequence table ``genome_lines``.

Columns used: ``line_id``, ``sample``, ``line``.  Every row counts, a
repeated row again, unless the query counts each delivered line once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from linetally.operators import isolates
from linetally.operators import sequences as seq
from linetally.operators.common import once_per_line
from linetally.sources.tables import GENOME_LINES, read_columns
from linetally.sources.writers import write_kv, write_table


def _lines(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return read_columns(spark, root, GENOME_LINES, *cols)


def dna_kmer_count_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """2-, 3- and 4-mer counts in one result; with ``output``, also sorted ``kmer<TAB>n`` lines."""
    result = seq.kmer_counts(_lines(spark, root, "line"))
    if output:
        write_kv(result, output, "kmer", "n")
    return result


def kmer_counts_by_k(spark: SparkSession, root: str) -> DataFrame:
    """``k, kmer, n, share`` for k = 2, 3, 4."""
    return seq.kmer_counts_by_k(_lines(spark, root, "line"))


def kmer_counts_by_sample(spark: SparkSession, root: str) -> DataFrame:
    """``sample, kmer, n`` for k = 2, 3, 4."""
    return seq.kmer_counts_by_sample(_lines(spark, root, "sample", "line"))


def kmer_counts_custom_k(spark: SparkSession, root: str, ks: Iterable[int] = (8,)) -> DataFrame:
    """``kmer, n`` for the caller's k-mer lengths (default 8)."""
    return seq.kmer_counts(_lines(spark, root, "line"), ks=ks)


def missing_kmers(spark: SparkSession, root: str) -> DataFrame:
    """``k, kmer``: ACGT strings of length 2 to 4 that never occur."""
    return seq.missing_kmers(_lines(spark, root, "line"))


def sequence_line_check(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, sample, kind, n_other`` for lines that are not plain upper-case ACGT."""
    return seq.sequence_line_check(_lines(spark, root, "line_id", "sample", "line"))


def sample_base_composition(spark: SparkSession, root: str) -> DataFrame:
    """Per-sample base counts and GC fraction."""
    return seq.base_composition(_lines(spark, root, "sample", "line"))


def kmer_counts_acgt(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned 2-, 3- and 4-mer counts over A, C, G, T only."""
    return seq.acgt_kmer_counts(_lines(spark, root, "line"))


def kmer_counts_distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """2-, 3- and 4-mer counts with each delivered line counted once."""
    return seq.kmer_counts(once_per_line(_lines(spark, root, "line_id", "line")))


def approx_distinct_kmers_by_sample(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct cleaned 21-mers per sample."""
    return seq.approx_distinct_kmers_by_sample(_lines(spark, root, "sample", "line"))


def approx_frequent_21mers(spark: SparkSession, root: str, support: float = 0.0001) -> DataFrame:
    """Cleaned 21-mers holding at least ``support`` of all 21-mer occurrences."""
    return seq.frequent_kmers(_lines(spark, root, "line"), k=21, support=support)


def canonical_kmer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Strand-independent 2-, 3- and 4-mer counts over cleaned sequence."""
    return seq.canonical_kmer_counts(_lines(spark, root, "line"))


def kmer_counts_by_sample_acgt(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned 2-, 3- and 4-mer counts per sample, over A, C, G, T only."""
    return seq.acgt_kmer_counts_by_sample(_lines(spark, root, "sample", "line"))


def kmer_spectrum(spark: SparkSession, root: str, k: int = 21) -> DataFrame:
    """Number of different k-mers per number of occurrences, both strands together."""
    return seq.kmer_spectrum(_lines(spark, root, "line"), k=k)


def fasta_record_load(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Whole sequence records; with ``output``, also replaces that parquet table."""
    records = seq.sequence_records(_lines(spark, root, "sample", "line_no", "line_id", "line"))
    if output:
        write_table(records, output)
    return records


def isolate_clusters(spark: SparkSession, root: str, clusters: int = 5) -> DataFrame:
    """Samples grouped by their 4-mer composition, to find related and contaminated ones."""
    return isolates.isolate_clusters(_lines(spark, root, "sample", "line"), clusters)
