"""The billing ledger: one row per saved quote request, partitioned by ingestion day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import LEDGER_SCHEMA


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the ledger (a Parquet file or a folder partitioned by ``ingestion_yyyymmdd``)."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def ledger_scan(ledger: DataFrame, report_type: str, first_day: int, last_day: int) -> DataFrame:
    """Rows of one report type ingested on days ``first_day..last_day`` (yyyymmdd, inclusive).

    The type is matched in lower case, as stored types vary in case. The ingestion bound
    is a plain comparison of the partition column, so a partitioned ledger is pruned to
    the requested days and a flat one gets the bounds as pushed Parquet filters.
    """
    return ledger.where(
        F.col("ingestion_yyyymmdd").between(F.lit(first_day), F.lit(last_day))
        & (F.lower(F.col("reportType")) == F.lit(report_type.lower()))
    )
