"""The document pipeline: from raw documents to packed training sequences.

Each stage is ``stage(spark, docs, root)`` and works on all documents that the one before it
kept. Every stage's result is saved, by the stage or by ``run``, so a lost executor never repeats
earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebill.llm import jobs, language_id, line_dedup, simhash, toxicity
from quotebill.llm.staging import PYTHON_BATCH, arrow_batches, saved_table
from quotebill.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach."""
    with arrow_batches(spark, PYTHON_BATCH):
        model = language_id.train(docs, "doc_id", "text", "lang")
        found = language_id.predict(docs, "text", model, "_language", "_score", keep_text=True, known_only=True)
        return saved_table(found.where(F.col("_language") != language_id.UNDETERMINED).select(*docs.columns), "pipeline-language")


def not_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop toxic documents."""
    with arrow_batches(spark, PYTHON_BATCH):
        labelled = jobs.labelled_documents(docs, read_table(spark, root, "labels"))
        chain = toxicity.train(labelled, "doc_id", "text", ["junk", "toxic"])
        found = toxicity.predict(docs, "text", chain, keep_text=True)
        return saved_table(found.where(F.col("toxic_score") < jobs.TOXIC_SCORE).select(*docs.columns), "pipeline-toxicity")


def without_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out the lines that a source repeats on many pages."""
    return line_dedup.drop_boilerplate(docs).withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    with arrow_batches(spark, PYTHON_BATCH):
        return simhash.drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places of the documents' tokens in training sequences."""
    return jobs.pack_texts(docs)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("boilerplate", without_boilerplate),
    ("near_duplicates", without_near_duplicates),
    ("packing", packed),
]
#: Stages that save their own result.
SAVED = {"language", "toxicity"}


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stage(spark, docs, root)
        if name not in SAVED:
            docs = saved_table(docs, f"pipeline-{name}")
    return docs
