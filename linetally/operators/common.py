"""Helpers shared by the operators: parameter checks, de-duplication, ranking."""

from __future__ import annotations

import math
import numbers
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def check_positive_int(value, name: str) -> int:
    """Return ``value`` if it is a positive integer, else raise ``ValueError``."""
    if isinstance(value, bool) or not isinstance(value, numbers.Integral) or value < 1:
        raise ValueError(f"{name} must be a positive integer, got {value!r}")
    return int(value)


def check_probability(value, name: str = "threshold") -> float:
    """Return ``value`` as a float if it is a number in [0, 1], else raise ``ValueError``."""
    if isinstance(value, bool) or not isinstance(value, numbers.Real):
        raise ValueError(f"{name} must be a number in [0, 1], got {value!r}")
    value = float(value)
    if math.isnan(value) or not 0.0 <= value <= 1.0:
        raise ValueError(f"{name} must be a number in [0, 1], got {value!r}")
    return value


def check_number(value, name: str) -> float:
    """Return ``value`` as a float if it is a real number (not NaN)."""
    if isinstance(value, bool) or not isinstance(value, numbers.Real) or math.isnan(float(value)):
        raise ValueError(f"{name} must be a number, got {value!r}")
    return float(value)


def once_per_line(df: DataFrame) -> DataFrame:
    """Keep one row per delivered line.

    Rows with equal ``line_id`` are copies, equal in every column, so the
    distinct rows are the distinct lines.  ``distinct`` groups on all columns
    and runs as a hash aggregation that drops copies on the map side before
    the shuffle; ``dropDuplicates(["line_id"])`` would instead carry the text
    through ``first()`` and fall back to sorting all of it.
    """
    return df.distinct()


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order).

    Spark plans a per-partition group limit before the shuffle, so only the
    leading rows of each group are exchanged.
    """
    check_positive_int(k, "k")
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (a total order), numbered 1..k.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k followed by one
    merge of at most k rows per partition; the numbering window then sees
    only those k rows.
    """
    check_positive_int(k, "k")
    leaders = df.orderBy(*order).limit(k)
    return leaders.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def trunc_toward_zero(c: Column) -> Column:
    """Drop the fraction of a double, rounding toward zero, as a 64-bit integer."""
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("bigint")


def join_spread(rows: DataFrame, per_key: DataFrame, keys: Sequence[str], by: str, copies: int = 8,
                how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``per_key`` (one row per key), each key's rows dealt over ``copies`` tasks.

    ``how`` is ``inner`` or ``left``.  Spark does not split a hot key when the other side is an aggregate, so the
    rows are salted by the column ``by`` and ``per_key`` is copied for each salt.
    """
    salted = rows.withColumn("_salt", F.pmod(F.hash(by), F.lit(copies)))
    copied = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    return salted.join(copied, [*keys, "_salt"], how).drop("_salt")
