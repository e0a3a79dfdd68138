"""The corpus jobs: each applies one operator to a whole table of a data folder.

Every job is ``job(spark, root) -> DataFrame``. Jobs that need a vocabulary take it from the
folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (byte_bpe, collocations, jaccard_join, language_id, line_dedup, order_minhash, packing, search, sharding,
               simhash, toxicity, whitening)
from .neighbours import with_next
from .staging import PYTHON_BATCH, arrow_batches, saved_table

SHARDS = 40
#: A document is toxic from this score on.
TOXIC_SCORE = 0.5


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def boilerplate_free_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    docs = read_table(spark, root, "documents")
    return line_dedup.drop_boilerplate(docs, dropped="lines_dropped").withColumn("n_chars", F.char_length("text"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"), "doc_id", "text")
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in one of 40 shards of near-equal size in bytes."""
    rows = read_table(spark, root, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.xxhash64("text").alias("text_key"),
    )
    placed = sharding.assign_shards(rows, SHARDS, F.col("size"), F.col("text_key"), F.col("doc_id"))
    return placed.drop("text_key").withColumn("grown_shard", F.lit(None).cast("int"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4096 tokens."""
    return pack_texts(read_table(spark, root, "documents"))


def pack_texts(docs: DataFrame) -> DataFrame:
    """Place of the tokens of ``docs`` (``doc_id``, ``text``) in training sequences."""
    pieces = packing.token_pieces(docs, "doc_id", "text", tokenizer_file("word_bpe_49k.json"))
    with arrow_batches(docs.sparkSession, PYTHON_BATCH):  # packing runs the encoder
        return packing.pack(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, root, "documents")
    held_out = language_id.part_of(F.col("doc_id")) == 2
    model = language_id.train(docs.where(~held_out), "doc_id", "text", "lang")
    return language_id.predict(docs.select("doc_id", held_out.alias("held_out"), "text"), "text", model)


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, text, junk, toxic)`` of about ``toxicity.TRAINING_DOCS`` documents drawn from ``labels``."""
    marks = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    drawn = toxicity.draw_labelled(marks, "doc_id", ["junk", "toxic"])
    # Only labels are drawn from, and the sample is bounded, so no other text is moved.
    return saved_table(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), "labelled-documents")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    docs = read_table(spark, root, "documents")
    chain = toxicity.train(labelled_documents(docs, read_table(spark, root, "labels")), "doc_id", "text", ["junk", "toxic"])
    scored = toxicity.predict(docs.select("doc_id", "text"), "text", chain)
    return scored.withColumn("toxic", (F.col("toxic_score") >= TOXIC_SCORE).cast("int"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    ids = byte_bpe.encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), "text", ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    counted = ids.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), "ids")
    return byte_bpe.decode_ids(counted, "ids", ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that best answer each hundredth document taken as a query."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return search.top_k(docs, docs.where(F.col("doc_id") % 100 == 0), "doc_id", "text", 10)


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document whose four-word shingles are nearly those of others."""
    return jaccard_join.similar_sets(read_table(spark, root, "documents"), "doc_id", "text")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Phrases of each language whose words belong together, best first."""
    return collocations.top_collocations(read_table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's first four coordinates after whitening."""
    return whitening.whiten(read_table(spark, root, "embeddings"), "vec_id", "embedding", 4)


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document, and their likeness to those of the next document and of
    the text whose second half is replaced by the next document's beginning."""
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(docs.withColumn("print", order_minhash.fingerprint(F.col("text"))), "doc_id", ["text", "print"])
    length = F.char_length("text")
    half = F.floor(length / 2).cast("int")
    edited = paired.withColumn("edited", F.concat(
        F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half)))
    edited = edited.select(
        "doc_id", length.cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "print", "next_print",
        order_minhash.fingerprint(F.col("edited")).alias("edited_print"))
    return edited.select(
        "doc_id", "n_chars", "edited_sha256",
        order_minhash.as_text(F.col("print")).alias("fingerprint"),
        order_minhash.as_text(F.col("edited_print")).alias("edited_fingerprint"),
        order_minhash.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        order_minhash.likeness(F.col("print"), F.col("next_print")).alias("near_next"))
