"""Delivery audit of the raw line tables.

Per source unit (a book, a landed file or a sequenced sample): rows,
distinct delivered lines, missing and late load times, first and last load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.common import join_spread
from linetally.session import ensure_dataframe_checkpoint_dir

DAY_MICROS = 86_400_000_000


def unit_rows(df: DataFrame, source: str, unit_col: str) -> DataFrame:
    """``source, unit, line_id, loaded_at`` of one raw table; ``unit`` as text."""
    return df.select(F.lit(source).alias("source"), F.col(unit_col).cast("string").alias("unit"),
                     "line_id", "loaded_at")


def load_audit(rows: DataFrame) -> DataFrame:
    """Audit of ``source, unit, line_id, loaded_at`` rows, one row per (source, unit).

    Copies of a line are first reduced to one row per (unit, line id) with
    their number, which also yields the distinct line count without a
    distinct aggregate.  A line is late when loaded more than one day after
    the unit's first load, so each unit's first load time is joined back to
    its lines (the lines of one unit are dealt over several tasks) and
    all figures come from one aggregation over the joined lines.  The
    per-line rows are stored for their two uses, so each table is read once.
    """
    ensure_dataframe_checkpoint_dir(rows.sparkSession)
    per_line = rows.groupBy("source", "unit", "line_id", "loaded_at").agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    firsts = per_line.groupBy("source", "unit").agg(
        F.min("loaded_at").alias("first_loaded"), F.sum("copies").alias("unit_rows"))
    lines = join_spread(per_line, firsts.select("source", "unit", F.unix_micros("first_loaded").alias("first_us")),
                        ["source", "unit"], "line_id", copies=32)
    late = F.unix_micros("loaded_at") > F.col("first_us") + F.lit(DAY_MICROS)
    return lines.groupBy("source", "unit").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.coalesce(F.sum(F.when(F.col("loaded_at").isNull(), F.col("copies"))), F.lit(0)).cast("bigint").alias("null_loaded"),
        F.coalesce(F.sum(F.when(late, F.col("copies"))), F.lit(0)).cast("bigint").alias("late"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
