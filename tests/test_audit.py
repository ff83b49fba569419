"""Load audit on hand-made deliveries and on the odd tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from linetally.operators.audit import load_audit
from linetally.plans import audit
from tests.compare import assert_rows


def test_audit_counts(spark):
    t0 = dt.datetime(2026, 1, 1)
    rows = [("b", "1", 1, t0), ("b", "1", 1, t0), ("b", "1", 2, t0 + dt.timedelta(days=1)),
            ("b", "1", 3, t0 + dt.timedelta(days=1, seconds=1)), ("b", "1", 4, None), ("b", "2", 5, None)]
    df = spark.createDataFrame(rows, "source string, unit string, line_id long, loaded_at timestamp")
    assert_rows(load_audit(df), [
        ("b", "1", 5, 4, 1, 1, t0, t0 + dt.timedelta(days=1, seconds=1)),
        ("b", "2", 1, 1, 1, 0, None, None),
    ])


def test_audit_tables(spark, odd_dir, sf001):
    for root in (odd_dir, sf001):
        got = audit.load_audit(spark, root)
        assert set(r.source for r in got.select("source").distinct().collect()) == {
            "book_lines", "movie_rows", "genome_lines", "edge_lines"}
        assert got.where(F.col("distinct_lines") > F.col("rows")).count() == 0
        total = got.where(F.col("source") == "edge_lines").agg(F.sum("rows")).first()[0]
        assert total == spark.read.parquet(f"{root}/edge_lines.parquet").count()
