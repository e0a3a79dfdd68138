"""The append-only audit log of accepted and failed saves and change records.

``source_id`` identifies a row. ``merge_audit_rows`` adds rows of sources that the log doesn't hold
yet. Streams write each micro-batch as a folder of its own in one overwrite, so running the same batch again
after a restart replaces it instead of adding rows; the reader keeps one row per source.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from .insert_only import insert_new

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.StringType()),
        T.StructField("PK", T.StringType()),
        T.StructField("SK", T.StringType()),
        T.StructField("sk_utc", T.TimestampNTZType()),
        T.StructField("Status", T.StringType()),
        T.StructField("Event", T.StringType()),
        T.StructField("CorrelationID", T.StringType()),
        T.StructField("QuoteId", T.StringType()),
        T.StructField("Payload", T.StringType()),
        T.StructField("Input", T.StringType()),
    ]
)


def conform_audit(df: DataFrame) -> DataFrame:
    """Shape audit rows to the log schema; columns a source lacks become null."""
    cols = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in AUDIT_SCHEMA.fields
        ]
    )


def merge_audit_rows(rows: DataFrame, root: str) -> DataFrame:
    """Add audit rows to the log, each source once; returns the whole log."""
    return insert_new(conform_audit(rows), os.path.join(root, "audit"), "source_id")


def write_audit_batch(rows: DataFrame, root: str, batch: str) -> None:
    """Write one batch of audit rows; rewriting the same batch replaces it."""
    conform_audit(rows).write.mode("overwrite").parquet(os.path.join(root, "audit", f"batch={batch}"))


def read_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """The audit log, one row per ``source_id``."""
    try:
        log = spark.read.schema(AUDIT_SCHEMA).parquet(os.path.join(root, "audit"))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], AUDIT_SCHEMA)
        raise
    w = Window.partitionBy("source_id").orderBy(F.col("sk_utc").desc_nulls_last())
    return (
        log.withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") == 1)
        .select(*[f.name for f in AUDIT_SCHEMA.fields])
    )
