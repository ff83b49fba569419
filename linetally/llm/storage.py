"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linetally.session import new_run_folder


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as a table of its own and read again, so that no later failure computes it anew."""
    folder = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
