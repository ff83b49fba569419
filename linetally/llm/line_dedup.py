"""Removing boilerplate lines: lines that occur on many different sites.

Every line is known by the hash of its text without surrounding white space.
One aggregation builds a HyperLogLog sketch of the sites of each line.  Only
lines whose estimate lies near the limit get an exact distinct count.  The
first document with a line (smallest id) keeps it, so that no content is lost
everywhere at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.text import free_name
from linetally.session import ensure_dataframe_checkpoint_dir

# An estimate further than this share from the limit decides without an exact
# count: 12 standard errors of a sketch of 2^12 registers.
_MARGIN = 0.2
_LG_REGISTERS = 12
# Half of all sites make a line boilerplate, but never fewer or more than these.
_FEWEST_SITES, _MOST_SITES = 3, 10
# A line on a third of all pages is joined in so many parts.
_SALTS = 32


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r\x0b\f")))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def site_limit(docs: DataFrame, site_col: str = "source") -> int:
    """On how many sites a line must be to count as boilerplate: half of those in ``docs``, at least 3 and at most 10."""
    # more sites than these do not change the limit
    sites = docs.select(docs[site_col].cast("string")).distinct().limit(2 * _MOST_SITES).count()
    return max(_FEWEST_SITES, (sites + 1) // 2)


def boilerplate_lines(docs: DataFrame, min_sites: int | None = None, id_col: str = "doc_id", text_col: str = "text",
                      site_col: str = "source") -> DataFrame:
    """Lines to remove from each document: ``doc`` (its id) and ``hashes`` (array, without repeats).

    A line counts if at least ``min_sites`` different sites have it, by default
    ``site_limit``; all null sites together are one.  Blank lines never count.  Documents with nothing
    to remove have no row, and neither have those without an id.
    """
    ensure_dataframe_checkpoint_dir(docs.sparkSession)
    min_sites = site_limit(docs, site_col) if min_sites is None else min_sites
    filled = F.filter(_lines(docs[text_col]), lambda line: F.btrim(line, F.lit(" \t\r\x0b\f")) != "")
    lines = docs.select(
        docs[id_col].alias("doc"), F.coalesce(docs[site_col].cast("string"), F.lit("")).alias("site"),
        F.explode(F.array_distinct(F.transform(filled, _line_hash))).alias("hash")).checkpoint()

    sites = lines.groupBy("hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(_LG_REGISTERS))).alias("sites"),
        F.min("doc").alias("keeper"))
    likely = sites.where(F.col("sites") >= min_sites * (1 - _MARGIN)).checkpoint()
    near = likely.where(F.col("sites") <= min_sites * (1 + _MARGIN))
    counted = _join_lines(lines, near).groupBy("hash").agg(
        F.count_distinct("site").alias("exact"), F.first("keeper").alias("keeper"))
    spread = (likely.where(F.col("sites") > min_sites * (1 + _MARGIN)).select("hash", "keeper")
              .unionAll(counted.where(F.col("exact") >= min_sites).select("hash", "keeper")))
    return (_join_lines(lines, spread).where(F.col("doc") != F.col("keeper"))
            .groupBy("doc").agg(F.collect_set("hash").alias("hashes")))


def _join_lines(lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of ``lines`` whose hash is in ``chosen``; the rows of a frequent line are spread over salts."""
    salted = lines.withColumn("salt", F.pmod(F.hash("doc", "site"), F.lit(_SALTS)))
    copies = F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt")
    return salted.join(chosen.select("*", copies), ["hash", "salt"])


def remove_lines(text: Column, hashes: Column) -> Column:
    """``text`` without the lines of the given hashes; unchanged if ``hashes`` is null."""
    kept = F.filter(_lines(text), lambda line: ~F.array_contains(hashes, _line_hash(line)))
    return F.when(hashes.isNull(), text).otherwise(F.array_join(kept, "\n"))


def remove_boilerplate(docs: DataFrame, min_sites: int | None = None, id_col: str = "doc_id", text_col: str = "text",
                       site_col: str = "source", removed_col: str | None = None) -> DataFrame:
    """All rows of ``docs`` with boilerplate lines cut from the text; other columns stay.

    ``removed_col`` names a further column that counts the lines cut.  A null
    text stays null.  Copies of a row and other rows of one id are treated
    alike, as one document.  A document made of boilerplate only keeps an
    empty text.
    """
    found = boilerplate_lines(docs, min_sites, id_col, text_col, site_col)
    doc, hashes = free_name(docs, "boilerplate_doc"), free_name(docs, "boilerplate_hashes")
    joined = docs.join(found.toDF(doc, hashes), docs[id_col] == F.col(doc), "left")
    text = remove_lines(docs[text_col], F.col(hashes))
    columns = [text.alias(c) if c == text_col else docs[c] for c in docs.columns]
    if removed_col:
        columns.append(F.when(F.col(hashes).isNull(), 0).otherwise(F.size(F.filter(
            _lines(docs[text_col]), lambda line: F.array_contains(F.col(hashes), _line_hash(line)))))
            .cast("bigint").alias(removed_col))
    return joined.select(*columns)
