"""Delivery audit over all four raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from linetally.operators.audit import load_audit as audit_rows
from linetally.operators.audit import unit_rows
from linetally.sources.tables import UNIT_COLUMN, read_columns


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct lines, missing and late load times per book, file and sample."""
    parts = [unit_rows(read_columns(spark, root, name, unit, "line_id", "loaded_at"), name, unit)
             for name, unit in UNIT_COLUMN.items()]
    return audit_rows(reduce(DataFrame.unionByName, parts))
