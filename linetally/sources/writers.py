"""Writers: sorted key/value text output and versioned tables.

``write_kv`` produces the classic tab-separated result files: one
``key<TAB>value`` line per row, ascending by key, no header, replacing
earlier output.  The sort is a range-partitioned ``orderBy``, so the part
files are written in parallel and concatenating them in name order gives
the sorted whole; ``single_file=True`` writes one part instead.

``write_table`` replaces a parquet table.  ``write_version`` and
``latest_version`` keep numbered snapshots of a table that is read and
rewritten by the same job (an upsert), because Spark cannot overwrite a
path it is reading from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.session import ensure_dataframe_checkpoint_dir


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending order on ``keys``: byte order for strings, numeric for numbers."""
    return df.orderBy(*[F.col(k).asc() for k in keys])


def kv_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows rendered as ``key<TAB>value`` text, in key order."""
    return _rendered(sort_by_key(df.select(key, value), key), key, value)


def _rendered(ordered: DataFrame, key: str, value: str) -> DataFrame:
    return ordered.select(
        F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("value"))


def write_kv(df: DataFrame, path: str, key: str, value: str, single_file: bool = False) -> None:
    """Replace ``path`` with sorted ``key<TAB>value`` lines."""
    if single_file:
        # one sorted partition; merging partitions that are sorted would not promise their order
        rows = df.select(key, value).repartition(1).sortWithinPartitions(key)
        lines = _rendered(rows, key, value)
    else:
        lines = kv_lines(df, key, value)
    lines.write.mode("overwrite").text(path)


def numbered_lines(df: DataFrame, key: str) -> DataFrame:
    """``df`` with ``line_no``, the place from 1 of each row in ascending order of the unique ``key``.

    The rows are sorted in ranges of keys.  The number of rows in each range
    gives the place where the next one begins, so that no task holds all rows.
    """
    ensure_dataframe_checkpoint_dir(df.sparkSession)
    ordered = df.repartitionByRange(key).sortWithinPartitions(key).checkpoint()
    # the id holds the number of the range above its lowest 33 bits, and the place within it below
    placed = ordered.withColumn("_id", F.monotonically_increasing_id())
    part, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each range
    starts = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return placed.withColumn("_part", part).join(F.broadcast(starts), "_part").select(
        *df.columns, (F.col("_start") + place + 1).alias("line_no"))


def write_table(df: DataFrame, path: str) -> None:
    """Replace the parquet table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def _versions(spark: SparkSession, path: str) -> list[tuple[int, str, bool]]:
    """(number, folder, complete) of every ``v=N`` folder below ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            complete = bool(fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")))
            found.append((int(name[2:]), f"{path.rstrip('/')}/{name}", complete))
    return sorted(found)


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete snapshot below ``path``, or None."""
    complete = [folder for _, folder, done in _versions(spark, path) if done]
    return complete[-1] if complete else None


def write_version(spark: SparkSession, df: DataFrame, path: str) -> str:
    """Write ``df`` as the next snapshot ``v=N`` below ``path``; return its folder.

    N follows every existing folder, complete or not, so a write that failed
    halfway never blocks the next one; readers only see complete snapshots.
    """
    versions = _versions(spark, path)
    nxt = (versions[-1][0] + 1) if versions else 1
    target = f"{path.rstrip('/')}/v={nxt:08d}"
    df.write.mode("errorifexists").parquet(target)
    return target


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))
