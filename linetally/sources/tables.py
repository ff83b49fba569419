"""Reading the landed line tables.

Each raw table holds one row per delivered line of a text file:
``book_lines`` (text corpus), ``movie_rows`` (catalogue CSV lines),
``genome_lines`` (DNA sequence lines) and ``edge_lines`` (edge-list lines).
A table named ``name`` is stored as parquet at ``<root>/<name>.parquet``.
Only the columns an operator selects are read from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BOOK_LINES = "book_lines"
MOVIE_ROWS = "movie_rows"
GENOME_LINES = "genome_lines"
EDGE_LINES = "edge_lines"
# Whole text files, one row each, with their bytes in ``content``.
RAW_TEXT_FILES = "raw_text_files"

# The source unit of each raw table: one delivery (book, file or sample).
UNIT_COLUMN = {
    BOOK_LINES: "book_id",
    MOVIE_ROWS: "file_name",
    GENOME_LINES: "sample",
    EDGE_LINES: "file_name",
}


# Declared schemas of the raw tables, used where a schema cannot be read
# from the data first (file stream sources).
SCHEMAS = {
    BOOK_LINES: "line_id bigint, book_id bigint, line_no int, line string, loaded_at timestamp",
    MOVIE_ROWS: "line_id bigint, file_name string, line_no int, line string, loaded_at timestamp",
    GENOME_LINES: "line_id bigint, sample string, line_no int, line string, loaded_at timestamp",
    EDGE_LINES: "line_id bigint, file_name string, line_no int, line string, loaded_at timestamp",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The parquet table ``name`` below ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_columns(spark: SparkSession, root: str, name: str, *cols: str) -> DataFrame:
    """Columns ``cols`` of table ``name``."""
    return read_table(spark, root, name).select(*cols)


def stream_path(root: str, name: str) -> str:
    """Path that a file stream source accepts for table ``name``.

    A file stream source needs a folder or a glob.  The glob matches only the
    table itself, whether it is one parquet file or a folder of part files.
    """
    return table_path(root, name)[:-1] + "[t]"
