"""The file and table outputs that the jobs write next to their results."""

from __future__ import annotations

import uuid

from linetally.plans import genome, graph, movies
from tests.compare import assert_rows


def _out(scratch, name):
    return f"{scratch}/{name}-{uuid.uuid4().hex}"


def test_catalogue_and_quarantine_tables(spark, sf0001, scratch):
    cat, q = _out(scratch, "catalogue"), _out(scratch, "quarantine")
    loaded = movies.movie_catalog_load(spark, sf0001, output=cat)
    rejects = movies.movie_rejects(spark, sf0001, quarantine=q)
    assert_rows(spark.read.parquet(cat), [tuple(r) for r in loaded.collect()])
    assert_rows(spark.read.parquet(q), [tuple(r) for r in rejects.collect()])


def test_latest_versions_merge_reruns_change_nothing(spark, sf0001, scratch):
    cat = _out(scratch, "latest")
    first = movies.movie_latest_versions(spark, sf0001, catalogue=cat).collect()
    second = movies.movie_latest_versions(spark, sf0001, catalogue=cat).collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, second), key=repr)
    assert_rows(movies.movie_latest_versions(spark, sf0001), [tuple(r) for r in second])


def test_edge_table_and_quarantine(spark, sf0001, scratch):
    edges, q = _out(scratch, "edges"), _out(scratch, "bad-edges")
    loaded = graph.edge_list_load(spark, sf0001, output=edges, quarantine=q)
    assert spark.read.parquet(edges).count() == loaded.count() == graph.edge_list_load(spark, sf0001).count()
    assert spark.read.parquet(q).columns == ["line_id", "reason"]
    assert_rows(spark.read.parquet(q),
                [tuple(r) for r in graph.edge_line_rejects(spark, sf0001).select("line_id", "reason").collect()])


def test_sorted_kmer_and_shipped_outputs(spark, sf0001, scratch):
    for job, out in ((genome.dna_kmer_count_job, _out(scratch, "kmers")),
                     (graph.graph_above_mean_as_shipped, _out(scratch, "task2"))):
        result = job(spark, sf0001, output=out)
        lines = [r.value for r in spark.read.text(out).collect()]
        assert len(lines) == result.count()
        keys = [x.split("\t")[0] for x in lines]
        if job is genome.dna_kmer_count_job:
            assert keys == sorted(keys, key=lambda k: k.encode())
        else:
            assert [int(k) for k in keys] == sorted(int(k) for k in keys)


def test_threshold_rejected_before_work(spark, sf0001):
    import pytest
    for bad in (1.5, -0.5, "x"):
        with pytest.raises(ValueError):
            graph.graph_expected_degree_job(spark, sf0001, threshold=bad)
        with pytest.raises(ValueError):
            graph.probable_edges(spark, sf0001, threshold=bad)
