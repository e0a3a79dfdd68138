"""CSV export of a run's extract and the typed or all-text read back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import LEDGER_SCHEMA

TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"
#: Keeps every text value as it is: outer blanks, quotes, backslashes and line breaks.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def extract_csv_path(root: str, report_type: str, cycle_close_yyyymm: int) -> str:
    return os.path.join(root, "extract", f"report_type={report_type.lower()}", f"cycle={cycle_close_yyyymm}")


def write_extract_csv(extract: DataFrame, root: str, report_type: str, cycle_close_yyyymm: int) -> int:
    """Write the extract as CSV with a lower-case header, replacing that type and cycle only.

    Nulls become empty fields, an empty string is quoted (``""``) so it reads back as
    ``''``. Returns the number of data rows written, counted while writing.
    """
    obs = Observation("extract_csv")
    cols = [F.col(c).alias(c.lower()) for c in extract.columns]
    (
        extract.select(*cols)
        .observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .options(**EXACT_TEXT)
        .option("header", True)
        .option("timestampNTZFormat", TS_FORMAT)
        .option("dateFormat", DATE_FORMAT)
        .csv(extract_csv_path(root, report_type, cycle_close_yyyymm))
    )
    return int(obs.get.get("rows", 0))


def csv_reader(spark: SparkSession):
    # An unquoted empty field is null and a quoted one ('""') is ''. Spark compares every
    # field with ``nullValue`` after parsing, so that option gets a sentinel that never
    # occurs; the parser itself maps unquoted empty fields to the sentinel.
    return (
        spark.read.options(**EXACT_TEXT, multiLine=True)
        .option("header", True)
        .option("nullValue", "\u0001")
        .option("mode", "PERMISSIVE")
        .option("timestampNTZFormat", TS_FORMAT)
        .option("dateFormat", DATE_FORMAT)
    )


def read_extract_csv(spark: SparkSession, path: str, typed: bool = True) -> DataFrame:
    """Read an exported extract back.

    Typed: identifiers stay text with their leading zeros and every other column gets
    its ledger type; unparsable values become null. Untyped: every column is text.
    Either way an empty field is null.
    """
    text_schema = T.StructType([T.StructField(f.name.lower(), T.StringType()) for f in LEDGER_SCHEMA.fields])
    raw = csv_reader(spark).schema(text_schema).csv(path)
    if not typed:
        return raw
    out = []
    for f in LEDGER_SCHEMA.fields:
        c = F.col(f.name.lower())
        if isinstance(f.dataType, T.StringType):
            out.append(c.alias(f.name.lower()))
        elif isinstance(f.dataType, T.TimestampNTZType):
            # A zone-free cast: the text is wall-clock time, whatever the session zone.
            out.append(c.try_cast("timestamp_ntz").alias(f.name.lower()))
        else:
            out.append(c.try_cast(f.dataType).alias(f.name.lower()))
    return raw.select(*out)
