"""Tables that only ever gain rows, each of them once."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``; one that nothing was written to is empty."""
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def insert_new(rows: DataFrame, path: str, key: str, sort: Sequence[str] = ()) -> DataFrame:
    """Add those ``rows`` to the table at ``path`` whose ``key`` it doesn't hold; returns the whole table.

    Of rows repeated under one key one is added. Whatever was written before stays as it is, so
    inserting the same rows again, or a batch that overlaps an earlier one, adds nothing twice. Each insert
    is a folder of its own that appears when its job commits; with ``sort`` its files follow each other in
    that order.
    """
    spark = rows.sparkSession
    held = read_rows(spark, path, rows.schema).select(key)
    new = rows.dropDuplicates([key]).join(held, key, "left_anti").select(*rows.columns)
    if sort:
        new = new.repartitionByRange(*sort).sortWithinPartitions(*sort)
    new.write.parquet(f"{path}/insert={uuid.uuid4().hex}")
    return read_rows(spark, path, rows.schema)
