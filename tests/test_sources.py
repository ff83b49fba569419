"""Text-file reading, sorted key/value writing and versioned tables."""

from __future__ import annotations

import glob
import os
import uuid

from linetally.operators import graph as g
from linetally.sources.tables import stream_path
from linetally.sources.text_files import read_lines
from linetally.sources.writers import latest_version, sort_by_key, write_kv, write_version


def test_read_lines_bom_line_ends_and_bad_bytes(spark, scratch):
    path = f"{scratch}/raw-{uuid.uuid4().hex}.txt"
    # made-up bytes: a byte-order mark, CRLF, CR and LF line ends, an empty line, an invalid byte
    with open(path, "wb") as f:
        f.write(b"\xef\xbb\xbfab\r\ncd\ref\n\nC\xf4te\n")
    assert [r.line for r in read_lines(spark, path).collect()] == ["ab", "cd", "ef", "", "C�te"]


def test_write_degrees_file(spark, scratch):
    edges = g.load_edges(spark.createDataFrame(
        [(i, x) for i, x in enumerate(["1 2 0.75", "1 3 0.5", "2 3 0.25", "3 3 1.0", "4 10 0.5 extra",
                                       "1 2 0.75", "5 6 0.125"])], "line_id long, line string"))
    out = f"{scratch}/degrees-{uuid.uuid4().hex}"
    write_kv(g.expected_degrees(edges), out, "vertex", "degree", single_file=True)
    write_kv(g.expected_degrees(edges), out, "vertex", "degree", single_file=True)  # replaces
    parts = sorted(glob.glob(os.path.join(out, "part-*")))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as f:
        assert f.read() == "1\t2.0\n2\t1.5\n3\t2.5\n4\t0.5\n10\t0.5\n"


def test_parallel_parts_concatenate_in_order(spark, scratch):
    df = spark.range(0, 5000).selectExpr("CAST(id * 7 % 5000 AS INT) AS k", "id AS v").repartition(7)
    out = f"{scratch}/kv-{uuid.uuid4().hex}"
    write_kv(df, out, "k", "v")
    keys = []
    for part in sorted(glob.glob(os.path.join(out, "part-*"))):
        with open(part, encoding="utf-8") as f:
            keys += [int(line.split("\t")[0]) for line in f]
    assert keys == sorted(keys) and len(keys) == 5000


def test_string_keys_sort_by_bytes(spark):
    df = spark.createDataFrame([(k,) for k in ["a1e", "Uganda", "USA", "a10c", "UK"]], "k string")
    assert [r.k for r in sort_by_key(df, "k").collect()] == ["UK", "USA", "Uganda", "a10c", "a1e"]


def test_versions(spark, scratch):
    root = f"{scratch}/versions-{uuid.uuid4().hex}"
    assert latest_version(spark, root) is None
    write_version(spark, spark.range(3), root)
    second = write_version(spark, spark.range(5), root)
    assert latest_version(spark, root) == second
    assert spark.read.parquet(second).count() == 5


def test_byte_order_mark_only_at_file_start(spark, scratch):
    path = f"{scratch}/bom-{uuid.uuid4().hex}.txt"
    # made-up file: a leading byte-order mark, and U+FEFF at the start of a later line
    with open(path, "wb") as f:
        f.write(b"\xef\xbb\xbfab\ncd\n\xef\xbb\xbfmid\n")
    assert [r.line for r in read_lines(spark, path).collect()] == ["ab", "cd", "\ufeffmid"]


def test_version_after_failed_write(spark, scratch):
    root = f"{scratch}/versions-{uuid.uuid4().hex}"
    first = write_version(spark, spark.range(2), root)
    os.makedirs(f"{root}/v=00000002")  # a snapshot whose write stopped before completing
    assert latest_version(spark, root) == first
    third = write_version(spark, spark.range(4), root)
    assert third.endswith("v=00000003") and latest_version(spark, root) == third


def test_single_result_file_is_sorted(spark, scratch):
    path = f"{scratch}/single-{uuid.uuid4().hex}"
    write_kv(spark.range(5000).selectExpr("lpad(cast(id * 7919 % 5000 as string), 5, '0') as k", "id as v").repartition(40),
             path, "k", "v", single_file=True)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1
    with open(f"{path}/{files[0]}") as file:
        keys = [line.split("\t")[0] for line in file]
    assert keys == sorted(keys) and len(keys) == 5000


def test_stream_path_ignores_similar_folders(spark, scratch):
    root = f"{scratch}/similar-{uuid.uuid4().hex}"
    spark.range(3).write.parquet(f"{root}/lines.parquet")
    spark.range(4).write.parquet(f"{root}/lines.parquet_old")
    assert spark.read.parquet(stream_path(root, "lines")).count() == 3
