"""Continuous change-feed consumers: the publisher and the ledger landing.

Both read the item change records as a stream, each with its own checkpoint. A record
redelivered by the feed is handled once, at its first arrival: each micro-batch keeps
the earliest copy of every record it holds and drops records an earlier batch already
consumed. Consumed record ids are stored per batch; a batch only looks at ids from
earlier batches, within the id range it holds (Parquet statistics skip the rest), so a
replayed batch sees the same history and writes the same output.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import changes as CH
from ..plans.change_jobs import publish
from ..schemas import CHANGES_SCHEMA
from .sources import batch_name, folder, read_or_empty, read_stream, run_available

_SEEN_SCHEMA = T.StructType([T.StructField("record_id", T.LongType()), T.StructField("batch", T.StringType())])


def new_first_arrivals(spark: SparkSession, batch: DataFrame, state_root: str, batch_id: int) -> DataFrame:
    """Earliest copy of each record in the batch that no earlier batch consumed."""
    first = CH.first_arrivals(batch).persist()
    bounds = first.agg(F.min("record_id").alias("lo"), F.max("record_id").alias("hi")).first()
    if bounds["lo"] is None:
        return first
    seen = (
        read_or_empty(spark, folder(state_root, "seen"), _SEEN_SCHEMA)
        .where((F.col("batch") < batch_name(batch_id)) & F.col("record_id").between(bounds["lo"], bounds["hi"]))
        .select("record_id")
    )
    return first.join(seen, "record_id", "left_anti")


def remember(fresh: DataFrame, state_root: str, batch_id: int) -> None:
    """Store the ids a batch consumed, range-partitioned and sorted, so that every file
    covers a narrow id range and later range lookups skip most files and row groups."""
    parts = int(fresh.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (fresh.select("record_id").repartitionByRange(parts, "record_id").sortWithinPartitions("record_id")
     .write.mode("overwrite").parquet(folder(state_root, "seen", f"batch={batch_name(batch_id)}")))


def publisher_batch(spark: SparkSession, out_root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_first_arrivals(spark, batch, out_root, batch_id).persist()
        publish(spark, fresh, out_root, batch_name(batch_id))
        remember(fresh, out_root, batch_id)
        fresh.unpersist()

    return handle


def run_change_publisher(spark: SparkSession, source: str, out_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Publish the change stream under ``out_root``; returns everything published so far."""
    stream = read_stream(spark, source, CHANGES_SCHEMA, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(publisher_batch(spark, out_root)),
                  folder(out_root, "checkpoints", "publisher"))
    return spark.read.parquet(folder(out_root, "messages")).select(*CH.PUBLISHED_COLUMNS)


LANDING_COLUMNS = ["record_id", "quoteID", "reportType", "producerCode", "policyNumber", "currenttimestamp",
                   "ingestion_yyyymmdd"]


def landing_batch(spark: SparkSession, out_root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_first_arrivals(spark, batch, out_root, batch_id).persist()
        rows = CH.ledger_landing(CH.published(CH.classified(fresh))).withColumn("batch", F.lit(batch_name(batch_id)))
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        # Range-partitioned by landing day, so each task writes a few days' files.
        (rows.repartitionByRange(parts, "ingestion_yyyymmdd", "record_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("ingestion_yyyymmdd", "batch").parquet(folder(out_root, "ledger")))
        remember(fresh, out_root, batch_id)
        fresh.unpersist()

    return handle


def run_ledger_landing(spark: SparkSession, source: str, out_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land the change stream into the ledger under ``out_root`` (its own checkpoint)."""
    stream = read_stream(spark, source, CHANGES_SCHEMA, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(landing_batch(spark, out_root)),
                  folder(out_root, "checkpoints", "landing"))
    landed = spark.read.parquet(folder(out_root, "ledger"))
    return landed.select(*[F.col(c) for c in LANDING_COLUMNS]).withColumn(
        "ingestion_yyyymmdd", F.col("ingestion_yyyymmdd").cast("int"))
