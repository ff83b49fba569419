"""Corpus queries over a folder of tables: each takes (spark, tables_folder).

They apply the operators of this package to the whole ``documents`` or
``embeddings`` table and reduce texts and ids to digests that are easy to
compare between runs.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm import (
    alignment, language, language_model, line_dedup, mixing, near_duplicates, neighbours, quality, secrets, sentencepiece,
    shingle_join, spots, storage, text, vector_search,
)
from linetally.sources.tables import read_table

TOKENIZER_FILE = "piece_bpe_32k.model"
BYTE_LEVEL_FILE = "byte_bpe_50k.tiktoken"
# Documents with at least this score count as good.
GOOD_QUALITY = 0.3


def tokenizer_model() -> bytes:
    """The SentencePiece model in the folder that the variable TOKENIZER_DIR names."""
    return sentencepiece.read_model(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Number and place of the secrets in each document."""
    found = read_table(spark, root, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    basic = ("assign", "access", "hex")

    def count(kind):
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id", *map(count, basic),
        F.sha2(joined(F.filter("found", lambda s: s.kind.isin(*basic))), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document and the text that they decode to, as digests."""
    model = tokenizer_model()
    docs = read_table(spark, root, "documents")
    coded = docs.select("doc_id", sentencepiece.round_trip(F.col("text"), model).alias("coded"))
    return coded.select(
        "doc_id", F.size("coded.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"))


def boilerplate_removal(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the lines that many sites share."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return line_dedup.remove_boilerplate(docs, removed_col="lines_removed").select("doc_id", "lines_removed", "text")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    table = read_table(spark, root, "embeddings")
    vectors = table.select("vec_id", vector_search.scaled_vector(F.col("embedding")).alias("vector"))
    return vector_search.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixing.mixture(read_table(spark, root, "documents"))


def language_names(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learnt from four fifths of them."""
    docs = read_table(spark, root, "documents")
    held_out = text.fold(F.col("doc_id"), 5) == 0
    filters = language.fit_languages(docs.where(~held_out).select("text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language(F.col("text"), filters).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document, learnt from labels of four fifths of them."""
    docs = read_table(spark, root, "documents")
    held_out = text.fold(F.col("doc_id"), 5) == 0
    labels = read_table(spark, root, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    voters = quality.fit_voters(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), voters).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def text_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each document, and how it changes when the last quarter gives way to other text.

    The other text is the beginning of the next document by id.  The
    fingerprint is also compared with that of the next document itself.
    """
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    row = ("n_chars bigint,edited_sha256 string,fingerprint string,edited_fingerprint string,"
           "near_edited double,near_next double,n_spots int")

    @F.arrow_udf(f"struct<{row}>")
    def compare(texts: pa.Array, following: pa.Array) -> pa.Array:
        out = []
        for start in range(0, len(texts), 256):
            own, after = (column[start:start + 256].to_pylist() for column in (texts, following))
            edited = [t[:len(t) - len(t) // 4] + (a or "")[:len(t) // 4] for t, a in zip(own, after)]
            spot = spots.spot_signatures(own + edited + [a or "" for a in after])
            n = len(own)
            out += [{"n_chars": len(t), "edited_sha256": hashlib.sha256(e.encode()).hexdigest(),
                     "fingerprint": spots.pack(a), "edited_fingerprint": spots.pack(b),
                     "near_edited": spots.likeness(a, b), "near_next": spots.likeness(a, c), "n_spots": len(a)}
                    for t, e, a, b, c in zip(own, edited, spot[:n], spot[n:2 * n], spot[2 * n:])]
        kinds = {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64(), "int": pa.int32()}
        return pa.array(out, pa.struct([(name, kinds[kind]) for name, kind in map(str.split, row.split(","))]))

    pairs = neighbours.with_next(docs, "doc_id", "text", "following")
    return pairs.select("doc_id", compare("text", "following").alias("c")).select("doc_id", "c.*")


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of each document under a model of six sevenths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = text.fold(F.col("doc_id"), 7) == 2
    model = language_model.fit_language_model(docs.where(~held_out).select("text"))
    return language_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates that each document belongs to, by shingles of four words."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), shingle_words=4)


def similar_text_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of alike documents that each one belongs to, by an exact join on shingles of five words."""
    return shingle_join.shingle_join(read_table(spark, root, "documents"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and how usual these links are in all documents."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE), "rb") as ranks:
        tokenizers = alignment.Tokenizers(ranks.read(), tokenizer_model())
    rows = alignment.aligned(read_table(spark, root, "documents"), tokenizers)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    rows = rows.withColumn("groups_sha256", digest).drop("groups")
    return alignment.linked_counts(storage.saved(rows, "aligned-tokens")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
