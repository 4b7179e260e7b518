"""One function per corpus job: (spark, folder of Parquet tables) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import language, leaks, merkle, near_copies, passages, pieces, sharding, toxicity, web_pages
from ledgerflow.llm.common_lines import drop_common_lines
from ledgerflow.llm.filter_audit import audit_filters
from ledgerflow.llm.texts import fold


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards with equal row counts and the corpus's source mixture."""
    return sharding.interleave(_table(spark, folder, "documents"), shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprints of all documents, and how they change when the last third is edited."""
    return merkle.fingerprint_edits(_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as SentencePiece ids, and whether decoding them gives back the text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    vocabulary = pieces.read_pieces()
    decoded = pieces.decode_ids(pieces.encode_texts(docs, pieces=vocabulary), pieces=vocabulary)
    return decoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"),
                          F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 0
    model = language.train(docs.filter(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 3) == 1
    model = toxicity.train(docs, _table(spark, folder, "labels").filter(~held_out))
    scored = toxicity.score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def _count_kind(kind: str) -> Column:
    return F.regexp_count("spans", F.lit(rf"\b{kind}:")).cast("long").alias(f"n_{kind}")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, and the first document with exactly its text."""
    return near_copies.classes(_table(spark, folder, "documents"))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item that a document holds, be it with other numbers, names or units."""
    return leaks.leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return web_pages.extract(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one already has."""
    return passages.remove_repeats(_table(spark, folder, "documents"))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes from each source at every step of every order."""
    return audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of every document ten or more documents have, and a digest of the rest."""
    kept = drop_common_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
