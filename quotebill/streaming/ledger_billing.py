"""From item changes to amounts owed: land the feed as full ledger rows and bill what it touches.

Each micro-batch lands its new records by report type and landing day, then bills the report types
and order months that they belong to anew, from all rows landed so far. Other months' bills stay as
they are. Bills are maxima and sums over landed rows, so the split into batches doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..constants import REPORT_TYPES
from ..functions.dates import yyyymm
from ..operators import changes as CH
from ..operators.monthly import every_month_billing
from ..schemas import CHANGES_SCHEMA, LEDGER_SCHEMA
from .change_feed import new_first_arrivals, remember
from .sources import batch_name, folder, read_or_empty, read_stream, run_available

BILLS_SCHEMA = T.StructType([
    T.StructField("report_type", T.StringType()), T.StructField("order_yyyymm", T.IntegerType()),
    T.StructField("producerCode", T.StringType()), T.StructField("bind_ratio", T.IntegerType()),
    T.StructField("total_amount", T.DoubleType()), T.StructField("orderCounter", T.LongType()),
    T.StructField("bindCounter", T.LongType())])


def landed_ledger(spark: SparkSession, out_root: str) -> DataFrame:
    """The ledger rows landed under ``out_root``, one per published record."""
    return read_or_empty(spark, folder(out_root, "ledger"), T.StructType([*LEDGER_SCHEMA.fields, T.StructField("record_id", T.LongType())]))


def billing_batch(spark: SparkSession, out_root: str):
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_first_arrivals(spark, batch, out_root, batch_id).persist()
        rows = CH.full_ledger_rows(CH.classified(fresh, dedupe=False)).persist()
        labels = {"type_label": F.lower("reportType"), "batch": F.lit(batch_name(batch_id))}
        (rows.withColumns(labels).repartitionByRange(parts, "type_label", "ingestion_yyyymmdd", "record_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("type_label", "ingestion_yyyymmdd", "batch").parquet(folder(out_root, "ledger")))
        kind, month = F.upper("reportType"), yyyymm(F.col("firstOrderDate"))
        touched = rows.where(kind.isin(*REPORT_TYPES) & month.isNotNull()).select(kind.alias("_type"), month.alias("_month")).distinct()
        again = landed_ledger(spark, out_root).join(touched, (kind == F.col("_type")) & (month == F.col("_month")), "left_semi")
        bills = every_month_billing(again).select(*BILLS_SCHEMA.fieldNames())
        (bills.repartitionByRange(parts, "report_type", "order_yyyymm", "producerCode")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("report_type", "order_yyyymm").parquet(folder(out_root, "bills")))
        remember(fresh, out_root, batch_id)
        rows.unpersist()
        fresh.unpersist()

    return handle


def run_change_feed_billing(spark: SparkSession, source: str, out_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land and bill the change stream under ``out_root``; returns the bills of all months so far."""
    stream = read_stream(spark, source, CHANGES_SCHEMA, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(billing_batch(spark, out_root)), folder(out_root, "checkpoints", "billing"))
    return read_or_empty(spark, folder(out_root, "bills"), BILLS_SCHEMA).select(*BILLS_SCHEMA.fieldNames())
