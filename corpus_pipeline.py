"""From raw documents to the token ids of a training mix.

Low-quality documents go first, then boilerplate lines and near-duplicates.
What remains is mixed to target shares by source and encoded.  Each stage is a
function of (session, documents, folder of tables).  All but the last return
documents with the columns that they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm import line_dedup, mixing, near_duplicates, quality, sentencepiece
from linetally.llm.queries import GOOD_QUALITY, tokenizer_model
from linetally.llm.text import free_name
from linetally.session import new_run_folder
from linetally.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the labelled ones call good.  Null and empty texts have the mean quality."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    voters = quality.fit_voters(docs, labels)
    return docs.where(quality.quality_score(docs["text"], voters) >= GOOD_QUALITY)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many sources share.

    A document of such lines only goes; the first document that has them keeps
    them.  ``n_chars`` follows the text.
    """
    removed = free_name(docs, "lines_removed")
    cleaned = line_dedup.remove_boilerplate(docs, removed_col=removed)
    cleaned = cleaned.where((F.col(removed) == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    length = F.when(F.col(removed) > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document by id of each group that shares four fifths of its five-word shingles.

    Rows without an id stay.
    """
    kept = near_duplicates.near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    with_id = docs.join(kept, "doc_id", "left_semi").select(*docs.columns)
    return with_id.unionAll(docs.where(F.col("doc_id").isNull()))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of a mix of all sources, repeated as often as the mix takes them."""
    return mixing.mixed_documents(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, their number and the text that they stand for."""
    model = tokenizer_model()
    coded = docs.select("doc_id", "lang", "source", sentencepiece.round_trip(F.col("text"), model).alias("coded"))
    return coded.select("doc_id", "lang", "source", F.col("coded.ids").alias("token_ids"),
                        F.size("coded.ids").alias("n_tokens"), F.col("coded.text").alias("text"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_boilerplate),
    ("MinHash near-dedup", without_near_duplicates),
    ("source mixing", mixed_sources),
    ("SentencePiece encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is stored in the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = new_run_folder(spark, name.lower().replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
