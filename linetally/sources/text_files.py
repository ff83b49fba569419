"""Raw text files as line tables.

``read_lines`` gives one row per line of a file or folder of files: LF, CR
and CRLF all end a line, a UTF-8 byte-order mark is not part of the text,
and bytes that are not valid UTF-8 become U+FFFD.  ``file_lines`` does the same
for files that were landed whole, as rows of a table, and numbers the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text file(s) at ``path``; column ``line``."""
    # the line reader ends lines at LF, CR and CRLF and drops a byte-order mark
    # at the start of a file; the text itself may still hold invalid UTF-8
    raw = spark.read.text(path)
    return raw.select(F.make_valid_utf8(F.col("value")).alias("line"))


def file_lines(files: DataFrame, content: str = "content", keep: tuple[str, ...] = ("file_id", "file_name")) -> DataFrame:
    """``keep`` columns, ``line_no`` (from 1) and ``line`` for files whose bytes are in column ``content``.

    Text after the last line end is a line only if there is any.
    """
    text = F.make_valid_utf8(F.col(content).cast("string"))
    parts = files.select(*keep, text.alias("text")).select(*keep, F.split(
        F.when(F.col("text").startswith("\ufeff"), F.substring("text", 2, 2 ** 31 - 1)).otherwise(F.col("text")),
        "\r\n|\r|\n").alias("parts"))
    n_lines = F.size("parts") - (F.element_at("parts", -1) == "").cast("int")
    lines = parts.select(*keep, F.posexplode(F.slice("parts", 1, n_lines)).alias("at", "line"))
    return lines.select(*keep, (F.col("at") + 1).cast("bigint").alias("line_no"), "line")
