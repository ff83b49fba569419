"""Streaming jobs: two landings with a restart in between equal the batch result."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from linetally.plans import corpus, genome, graph, movies
from linetally.streaming import jobs
from tests.compare import assert_rows


def land_in_two_waves(spark, scratch, table_path):
    """Split a table into four files; return (landing folder, first-wave writer, second-wave writer)."""
    df = spark.read.parquet(table_path)
    parts = df.randomSplit([1.0, 1.0, 1.0, 1.0], seed=11)
    landing = f"{scratch}/landing-{uuid.uuid4().hex}"

    def wave(idx):
        def write():
            for i in idx:
                parts[i].coalesce(1).write.mode("append").parquet(landing)
        return write
    return landing, wave([0, 1]), wave([2, 3])


def run_twice(spark, scratch, table, start, result, totals=None):
    landing, first, second = land_in_two_waves(spark, scratch, table)
    work = f"{scratch}/work-{uuid.uuid4().hex}"
    first()
    for q in start(spark, landing, work, max_files_per_trigger=1):
        q.awaitTermination()
    if totals is not None:
        assert jobs.compact(spark, work, totals) is not None
    second()
    for q in start(spark, landing, work, max_files_per_trigger=1):
        q.awaitTermination()
    # a further run with nothing new changes nothing
    for q in start(spark, landing, work, max_files_per_trigger=1):
        q.awaitTermination()
    return result(spark, work), work


def test_numeronym_counts_resume(spark, scratch, sf0001):
    got, _ = run_twice(spark, scratch, f"{sf0001}/book_lines.parquet", jobs.start_numeronym_counts,
                       lambda s, w: jobs.numeronym_totals(s, w, 3), totals=jobs.NUMERONYM_TOTALS)
    assert_rows(got, [tuple(r) for r in corpus.numeronym_count_job(spark, sf0001, min_count=3).collect()])


def test_numeronym_daily(spark, scratch, sf0001):
    got, _ = run_twice(spark, scratch, f"{sf0001}/book_lines.parquet", jobs.start_numeronym_daily,
                       jobs.numeronym_daily_totals)
    from linetally.operators.numeronyms import numeronym_occurrences
    lines = spark.read.parquet(f"{sf0001}/book_lines.parquet").where(F.col("loaded_at").isNotNull())
    want = (numeronym_occurrences(lines.select(F.to_date("loaded_at").alias("day"), "line"), keep=("day",))
            .groupBy("day", "numeronym").count())
    assert_rows(got, [tuple(r) for r in want.collect()])


def test_kmer_counts_resume(spark, scratch, sf0001):
    got, _ = run_twice(spark, scratch, f"{sf0001}/genome_lines.parquet", jobs.start_kmer_counts, jobs.kmer_totals)
    assert_rows(got, [tuple(r) for r in genome.dna_kmer_count_job(spark, sf0001).collect()])


def test_runtime_resume_and_quarantine(spark, scratch, sf0001):
    got, work = run_twice(spark, scratch, f"{sf0001}/movie_rows.parquet", jobs.start_runtime_by_country,
                          jobs.runtime_totals)
    assert_rows(got, [tuple(r) for r in movies.movie_runtime_country_job(spark, sf0001).collect()])
    quarantined = spark.read.parquet(f"{work}/quarantine")
    assert_rows(quarantined, [tuple(r) for r in movies.movie_rejects(spark, sf0001).collect()])


def test_degrees_resume(spark, scratch, sf0001):
    got, work = run_twice(spark, scratch, f"{sf0001}/edge_lines.parquet", jobs.start_expected_degrees,
                          jobs.degree_totals, totals=jobs.DEGREE_TOTALS)
    assert_rows(got, [tuple(r) for r in graph.graph_expected_degree_job(spark, sf0001).collect()], digits=6)
    assert spark.read.parquet(f"{work}/quarantine").count() == graph.edge_line_rejects(spark, sf0001).count()


def test_catalog_load_exactly_once(spark, scratch, sf0001):
    got, _ = run_twice(spark, scratch, f"{sf0001}/movie_rows.parquet", jobs.start_catalog_load,
                       jobs.catalogue_rows)
    assert_rows(got, [tuple(r) for r in movies.movie_catalog_load(spark, sf0001).collect()])


@pytest.mark.parametrize("name", ["streaming_numeronym_counts", "streaming_kmer_counts"])
def test_table_entry_points(spark, sf0001, name):
    assert getattr(jobs, name)(spark, sf0001).count() > 0
