"""Streaming readers with fixed schemas and small helpers for batch-keyed folders."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` (a folder or a glob) as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def batch_name(batch_id: int) -> str:
    return f"{batch_id:012d}"


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet under ``path``; a folder that does not exist yet is an empty table."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def run_available(query_builder, checkpoint: str):
    """Start a stream that consumes everything available now, then wait for it."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def folder(root: str, *parts: str) -> str:
    return os.path.join(root, *parts)
