"""Quote intake over the stream of API calls.

Each micro-batch quarantines its rejected calls, audits failed saves, answers nothing
(gets are answered by the batch job) and writes, per (quote id, report type), a
partial item: the batch's latest valid save, its number of saves and earliest arrival.
The current item is the fold of all partials (latest save wins, counts add), which is
the same whatever the split into batches, and a replayed batch overwrites its own
partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import intake as I
from ..schemas import REQUESTS_SCHEMA
from ..sources.audit_log import write_audit_batch
from .sources import batch_name, folder, read_stream, run_available

_ITEM_FIELDS = ["producerCode", "policyNumber", "costPerReport"]


def intake_batch(spark: SparkSession, rates: DataFrame, out_root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(batch_id)
        v = I.validated(batch)
        (v.where(~F.col("valid")).select("request_id", "resource", "reason", "received_at")
         .write.mode("overwrite").parquet(folder(out_root, "rejected", f"batch={name}")))
        failures = I.request_failure_audit(batch).withColumn(
            "source_id", F.concat(F.lit("request:"), F.col("request_id")))
        write_audit_batch(failures, out_root, f"requests-{name}")
        priced = I.rate_lookup(I.save_flatten(batch), rates)
        partial = priced.groupBy("quoteID", "reportType").agg(
            F.max(F.struct("received_at", "request_id", *_ITEM_FIELDS)).alias("latest"),
            F.count(F.lit(1)).alias("saves"),
            F.min("received_at").alias("first_received_at"),
        )
        partial.write.mode("overwrite").parquet(folder(out_root, "item_partials", f"batch={name}"))

    return handle


def current_items(spark: SparkSession, out_root: str) -> DataFrame:
    partials = spark.read.parquet(folder(out_root, "item_partials"))
    folded = partials.groupBy("quoteID", "reportType").agg(
        F.max("latest").alias("latest"), F.sum("saves").alias("saves")
    )
    return folded.select(
        "quoteID", "reportType", *[F.col(f"latest.{c}").alias(c) for c in _ITEM_FIELDS],
        F.col("saves").cast("bigint"), F.col("latest.request_id").alias("request_id"),
    )


def run_request_intake(spark: SparkSession, source: str, rates: DataFrame, out_root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_stream(spark, source, REQUESTS_SCHEMA, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(intake_batch(spark, rates, out_root)),
                  folder(out_root, "checkpoints", "intake"))
    return current_items(spark, out_root)
