"""Running totals kept by a streaming aggregation and published per micro-batch.

Layout of a job's work folder:

* ``updates/batch_id=N/``: totals changed by micro-batch N (new values);
* ``quarantine/``: rejected lines (file sink, exactly-once);
* ``checkpoints/<query>/``: offsets and aggregation state of each query.

``current_totals`` reads the newest value of every key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linetally.sources.tables import SCHEMAS
from linetally.sources.writers import path_exists

AVAILABLE_NOW = {"availableNow": True}
BATCH_BYTES = 16 << 30


def read_stream(spark: SparkSession, source: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the raw table ``table`` landing at ``source`` (a folder or glob).

    A batch takes at most ``max_files_per_trigger`` files or, by default, about
    ``BATCH_BYTES``, so that a stop never loses more than one batch of a backlog.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(source)


def _publish(updates: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        # one folder per batch id: a replayed batch replaces its own output
        batch.write.mode("overwrite").parquet(f"{updates}/batch_id={batch_id}")
    return write


def start_totals(aggregated: DataFrame, work: str, name: str = "totals",
                 trigger: dict | None = None) -> StreamingQuery:
    """Run a streaming aggregation in update mode, publishing each batch's changed totals."""
    return (aggregated.writeStream.outputMode("update")
            .foreachBatch(_publish(f"{work}/updates"))
            .option("checkpointLocation", f"{work}/checkpoints/{name}")
            .trigger(**(trigger or AVAILABLE_NOW))
            .start())


def start_append(rows: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream of rows to the parquet folder ``path`` with the exactly-once file sink."""
    return (rows.writeStream.format("parquet").outputMode("append")
            .option("path", path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW))
            .start())


def start_quarantine(rejects: DataFrame, work: str, trigger: dict | None = None) -> StreamingQuery:
    """Append rejected lines to ``<work>/quarantine`` as they arrive."""
    return start_append(rejects, f"{work}/quarantine", f"{work}/checkpoints/quarantine", trigger)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for every query; re-raises the failure of any of them."""
    for q in queries:
        q.awaitTermination()


def _batch_folders(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the complete ``batch_id=N`` folders below ``path`` (folder names only)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and name[9:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(name[9:]))
    return sorted(ids)


def current_totals(spark: SparkSession, work: str, keys: Sequence[str], values: Sequence[str],
                   schema: str) -> DataFrame:
    """Newest published value of every key; ``schema`` names keys and values.

    Reads the newest snapshot written by ``compact_totals`` (if any) and the
    committed update folders of later batches only, so older folders are
    never opened and a batch still being written is not read.
    """
    snapshots = _batch_folders(spark, f"{work}/snapshots")
    since = snapshots[-1] if snapshots else -1
    parts = []
    if snapshots:
        parts.append(spark.read.schema(schema).parquet(f"{work}/snapshots/batch_id={since}")
                     .withColumn("batch_id", F.lit(since).cast("bigint")))
    # only committed batches (with _SUCCESS), so a batch being written is never half read
    newer = [b for b in _batch_folders(spark, f"{work}/updates") if b > since]
    if newer:
        updates = (spark.read.schema(f"{schema}, batch_id bigint").option("basePath", f"{work}/updates")
                   .parquet(*[f"{work}/updates/batch_id={b}" for b in newer]))
        parts.append(updates)
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact_totals(spark: SparkSession, work: str, keys: Sequence[str], values: Sequence[str],
                   schema: str) -> int | None:
    """Write the current totals as a snapshot at the newest published batch; return its id.

    Later reads start from the snapshot, so their cost no longer grows with
    the number of micro-batches.  Run it while the stream is stopped, or at
    any time as long as no batch newer than the snapshot is being written.
    Nothing is deleted.
    """
    published = _batch_folders(spark, f"{work}/updates")
    if not published:
        return None
    upto = published[-1]
    totals = current_totals(spark, work, keys, values, schema)
    snapshot = f"{work}/snapshots/batch_id={upto}"
    if not path_exists(spark, f"{snapshot}/_SUCCESS"):
        totals.write.mode("overwrite").parquet(snapshot)
    return upto


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows committed by ``start_append`` to ``path`` (empty before the first batch)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
