"""Report Parquet files, one folder per kind, report type and cycle-close month.

Layout: ``<root>/<kind>/report_type=<type>/ingestion_yyyymm=<close month>/``. A rerun
replaces exactly its own partitions; an empty rerun leaves them empty.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def report_partition_path(root: str, kind: str, report_type: str, cycle_close_yyyymm: int) -> str:
    return os.path.join(root, kind, f"report_type={report_type.lower()}", f"ingestion_yyyymm={cycle_close_yyyymm}")


def write_report_partition(df: DataFrame, root: str, kind: str, report_type: str, cycle_close_yyyymm: int) -> int:
    """Overwrite one run's partition with ``df`` (possibly empty); returns rows written.

    The partition path is written directly, so an empty result still replaces (clears)
    what an earlier run left there, which dynamic partition overwrite would not do.
    """
    obs = Observation(f"report_{kind}")
    (
        df.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .parquet(report_partition_path(root, kind, report_type, cycle_close_yyyymm))
    )
    return int(obs.get.get("rows", 0))


def write_report_partitions(df: DataFrame, root: str, kind: str) -> None:
    """Write many runs at once, partitioned by ``report_type`` and ``ingestion_yyyymm``.

    Dynamic partition overwrite replaces only the partitions present in ``df``.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report_type", "ingestion_yyyymm")
        .parquet(os.path.join(root, kind))
    )


def read_report_partition(
    spark: SparkSession, root: str, kind: str, report_type: str, cycle_close_yyyymm: int, schema: T.StructType
) -> DataFrame:
    """All ``*.parquet`` files of one cycle as one table; none gives an empty table."""
    path = report_partition_path(root, kind, report_type, cycle_close_yyyymm)
    try:
        return spark.read.schema(schema).option("pathGlobFilter", "*.parquet").parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
