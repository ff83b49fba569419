"""Physical plan properties: built-in expressions only, one scan, one parse, pruned reads."""

from __future__ import annotations

import re

import pytest

from linetally.functions.csv import FIELD
from linetally.operators import numeronyms as nym
from linetally.operators import sequences as seq
from linetally.plans import audit, corpus, genome, graph, movies


def plan_text(df, mode: str = "optimized") -> str:
    """The optimized logical plan, or with ``mode="executed"`` the physical plan, as text."""
    qe = df._jdf.queryExecution()
    return (qe.executedPlan() if mode == "executed" else qe.optimizedPlan()).toString()


BATCH = [(m, n) for m in (corpus, movies, genome, graph, audit)
         for n in dir(m) if not n.startswith("_") and callable(getattr(m, n))
         and getattr(getattr(m, n), "__module__", "") == m.__name__
         and n not in ("merge_latest_versions", "read_degrees", "load_edges_with_quarantine")]


@pytest.mark.parametrize("module,name", BATCH, ids=[n for _, n in BATCH])
def test_no_python_in_plans(spark, sf0001, module, name):
    text = plan_text(getattr(module, name)(spark, sf0001), "executed")
    assert "Python" not in text and "ArrowEval" not in text and "BatchEval" not in text


@pytest.mark.parametrize("module,name", BATCH, ids=[n for _, n in BATCH])
def test_no_cross_joins(spark, sf0001, module, name):
    df = getattr(module, name)(spark, sf0001)
    df.collect()
    text = plan_text(df, "executed") + plan_text(df)
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text and "Join Cross" not in text


def test_kmer_job_scans_once(spark, sf001):
    text = plan_text(genome.dna_kmer_count_job(spark, sf001), "executed")
    assert text.count("FileScan parquet") == 1


def test_field_regex_once(spark, sf001):
    for df in (movies.movie_genre_year_job(spark, sf001), movies.movie_runtime_country_job(spark, sf001)):
        assert plan_text(df).count(FIELD) == 1


def test_edge_split_once(spark, sf001):
    text = plan_text(graph.graph_expected_degree_job(spark, sf001))
    assert text.count("split(regexp_replace(") == 1


def test_pruned_and_pushed(spark, sf001):
    df = movies.movie_runtime_country_job(spark, sf001)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in text
    assert "PushedFilters: [IsNotNull(line), Not(StringStartsWith(line,imdbID))]" in text
    text = plan_text(corpus.numeronym_count_job(spark, sf001), "executed")
    assert re.search(r"ReadSchema: struct<line:string>", text)


def test_partition_count_does_not_change_results(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/book_lines.parquet").select("line")
    one = {tuple(r) for r in nym.numeronym_counts(lines.coalesce(1), min_count=1).collect()}
    many = {tuple(r) for r in nym.numeronym_counts(lines.repartition(13), min_count=1).collect()}
    assert one == many
    dna = spark.read.parquet(f"{sf001}/genome_lines.parquet").select("line")
    assert ({tuple(r) for r in seq.kmer_counts(dna.coalesce(1)).collect()}
            == {tuple(r) for r in seq.kmer_counts(dna.repartition(11)).collect()})


def test_degrees_shared_by_stats_and_filter(spark, sf001):
    df = graph.graph_above_mean_job(spark, sf001)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in text


def test_top_k_limits_before_the_shuffle(spark, sf001):
    for df in (corpus.top_numeronyms_per_book(spark, sf001), movies.top_genres_by_year(spark, sf001)):
        df.collect()
        assert "WindowGroupLimit" in plan_text(df, "executed")
    top = graph.top_degree_vertices(spark, sf001)
    top.collect()
    assert "TakeOrderedAndProject" in plan_text(top, "executed")
