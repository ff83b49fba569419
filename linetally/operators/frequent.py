"""Frequent items (heavy hitters) with exact counts and a small shuffle.

An item is frequent when it holds at least a fraction ``support`` of all
occurrences N.  Counting every distinct item exactly would shuffle nearly
every occurrence when most items are rare (as with 21-mers of a genome).
Instead:

1. Every occurrence is hashed into one of ``4 / support`` buckets and the
   buckets are counted.  Partial aggregation leaves at most that many rows
   per task, so this shuffle is small, and it yields N.  A bucket's count is
   at least the count of every item in it; a bucket of rare items carries
   about N / buckets = support * N / 4, a quarter of the threshold.
2. Only buckets with at least ``support * N`` occurrences can hold a
   frequent item; there are at most ``1 / support`` of them, a bound known
   before the job runs, so they are broadcast.  Occurrences in those buckets
   are counted exactly per item and filtered at ``support * N``.

The result is exact (``est_n`` is the true count), so it lies within any
error bound a caller may allow.  Memory per task is bounded by the bucket
count in step 1 and by the spilling hash aggregation in step 2.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(items: DataFrame, col: str, support: float, buckets: int | None = None) -> DataFrame:
    """``col, est_n`` for every value of ``col`` with at least ``support`` of all rows."""
    if not 0.0 < support <= 1.0:
        raise ValueError(f"support must lie in (0, 1], got {support!r}")
    n_buckets = buckets or int(math.ceil(4.0 / support))
    bucket = F.pmod(F.xxhash64(col), F.lit(n_buckets))
    keyed = items.select(col, bucket.alias("bucket"))
    per_bucket = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    total = per_bucket.agg(F.sum("n")).scalar()
    floor = total * F.lit(support)
    heavy = per_bucket.where(F.col("n") >= floor).select("bucket")
    candidates = keyed.join(F.broadcast(heavy), "bucket", "left_semi")
    counts = candidates.groupBy(col).agg(F.count(F.lit(1)).alias("est_n"))
    return counts.where(F.col("est_n") >= floor)
