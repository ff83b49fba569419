"""Joining each row to the next one in id order without sorting everything in one task."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROWS_PER_RANGE = 4096
_MOST_RANGES = 10_000


def with_next(df: DataFrame, id_col: str, value_col: str, next_col: str) -> DataFrame:
    """(id, value, next): the value of the row with the next larger id; after the last comes the first.

    The ids are cut into ranges that begin at ids of the table.  The first row
    of each range goes to the range before it too, where it follows the last
    row.  Rows of one id follow one another by value.  Null ids come first, but
    the last row is followed by the first row that has an id.
    """
    n = df.count()
    ranges = min(_MOST_RANGES, max(1, math.ceil(n / _ROWS_PER_RANGE)))
    firsts = df.select(F.percentile_approx(id_col, [i / ranges for i in range(ranges)], 100 * ranges)).head()[0]
    firsts = np.unique(np.array(firsts or [0], np.int64))

    @F.arrow_udf("array<int>")
    def own_and_previous(ids: pa.Array) -> pa.Array:
        ids = np.asarray(ids.fill_null(int(firsts[0])), np.int64)
        own = np.maximum(np.searchsorted(firsts, ids, "right") - 1, 0)
        previous = (own - 1) % len(firsts)
        return pa.array([[a, b] if first else [a] for a, b, first in zip(
            own.tolist(), previous.tolist(), (firsts[own] == ids).tolist())], pa.list_(pa.int32()))

    placed = df.select(F.col(id_col).alias("id"), F.col(value_col).alias("value"),
                       F.posexplode(own_and_previous(F.col(id_col))).alias("guest", "range"))
    # a null id has no place in the range before
    placed = placed.where(F.col("id").isNotNull() | (F.col("guest") == 0))
    after = F.lead("value").over(Window.partitionBy("range").orderBy("guest", "id", "value"))
    return placed.withColumn("after", after).where(F.col("guest") == 0).select(
        F.col("id").alias(id_col), F.col("value").alias(value_col), F.col("after").alias(next_col))
