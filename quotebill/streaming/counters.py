"""Agency bind counters kept current while change records stream in.

Per quote (quote id and report type) the stream keeps the latest event applied and the
counter group it counts in, as rows written under the batch that applied it. An event with
a greater seq moves the quote: -1 for the old group and +1 for the new one (and the same
for binds). Each micro-batch then rewrites only the groups it touched: their new
values are written under the batch's folder; a group whose count fell to 0 gets a
row with zero counts that hides it. A group's current value is its row from the
latest batch that touched it. Batches only look at what earlier ones wrote, so a repeated
batch writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..functions.keys import counter_pk, counter_sk
from ..functions.numbers import bind_ratio
from ..operators import changes as CH
from ..schemas import CHANGES_SCHEMA
from .sources import batch_name, folder, read_or_empty, read_stream, run_available

GROUP = ["reportType", "order_year", "order_month", "producerCode"]
QUOTE = ["quoteID", "reportType"]
#: An event's place in the order of events, then the counter group it counts in.
_EVENT = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("order_year", T.IntegerType()),
        T.StructField("order_month", T.IntegerType()),
        T.StructField("producerCode", T.StringType()),
        T.StructField("bound", T.BooleanType()),
    ]
)
_QUOTES_SCHEMA = T.StructType(
    [
        T.StructField("quoteID", T.StringType()),
        T.StructField("reportType", T.StringType()),
        T.StructField("event", _EVENT),
        T.StructField("batch", T.StringType()),
    ]
)
_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("reportType", T.StringType()),
        T.StructField("order_year", T.IntegerType()),
        T.StructField("order_month", T.IntegerType()),
        T.StructField("producerCode", T.StringType()),
        T.StructField("OrderCounter", T.LongType()),
        T.StructField("BindCounter", T.LongType()),
        T.StructField("batch", T.StringType()),
    ]
)


def counter_events(stream: DataFrame) -> DataFrame:
    """Published events of the stream, with the fields the counters need."""
    events = CH.published(CH.classified(stream, dedupe=False))
    return events.select(
        "quoteID", "reportType", "seq", "record_id",
        F.col("key").alias("producerCode"),
        F.year("firstOrderDate").alias("order_year"), F.month("firstOrderDate").alias("order_month"),
        (F.col("policyNumber").isNotNull() & (F.col("policyNumber") != "")).alias("bound"),
    )


def moved_quotes(events: DataFrame, earlier: DataFrame) -> DataFrame:
    """``(quoteID, reportType, event, old)``: quotes whose newest event in a batch is newer than that of
    ``earlier`` batches, ``old`` (null for new quotes)."""
    event = F.struct(*_EVENT.names).cast(_EVENT)
    newest = events.groupBy(*QUOTE).agg(F.max(event).alias("event"))
    known = earlier.select(*[F.col(name).alias(f"_{name}") for name in QUOTE], F.col("event").alias("old"))
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in QUOTE]
    found = newest.join(known, same, "left").groupBy(*QUOTE).agg(F.first("event").alias("event"), F.max("old").alias("old"))
    order = lambda name: F.struct(F.col(name).seq, F.col(name).record_id)
    return found.where(F.col("old").isNull() | (order("event") > order("old")))


def group_deltas(moved: DataFrame) -> DataFrame:
    """What moved quotes take from their old counter groups and add to their new ones."""
    def part(name: str, sign: int) -> F.Column:
        event = F.col(name)
        return F.struct(event.order_year.alias("order_year"), event.order_month.alias("order_month"),
                        event.producerCode.alias("producerCode"), F.lit(sign).alias("d_orders"),
                        F.when(event.bound, sign).otherwise(0).alias("d_binds"))

    return moved.select("reportType", F.inline(F.array(part("old", -1), part("event", 1)))).where("order_year is not null")


def _months_filter(months) -> F.Column:
    """Partition filter for the given (type, year, month) triples."""
    cond = F.lit(False)
    for rtype, year, month in months:
        cond = cond | ((F.col("reportType") == rtype) & (F.col("order_year") == year) & (F.col("order_month") == month))
    return cond


def apply_events(spark: SparkSession, out_root: str):
    """Write the quotes a batch moved and the new values of the groups it touched.

    Counter rows are partitioned by type and order month, then by batch, so a batch
    reads earlier values only from the months it touched (a short list, collected).
    """
    def handle(events: DataFrame, batch_id: int) -> None:
        quotes = read_or_empty(spark, folder(out_root, "counted_quotes"), _QUOTES_SCHEMA)
        own = folder(out_root, "counted_quotes", f"batch={batch_name(batch_id)}")
        moved = moved_quotes(events, quotes.where(F.col("batch") < batch_name(batch_id))).persist()
        moved.select(*QUOTE, "event").write.mode("overwrite").parquet(own)
        touched = group_deltas(moved).groupBy(*GROUP).agg(F.sum("d_orders").alias("d_o"), F.sum("d_binds").alias("d_b")).persist()
        months = [tuple(r) for r in touched.select("reportType", "order_year", "order_month").distinct().collect()]
        earlier = read_or_empty(spark, folder(out_root, "counters"), _COUNTS_SCHEMA).where(
            (F.col("batch") < batch_name(batch_id)) & _months_filter(months))
        latest = earlier.withColumn(
            "_r", F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.col("batch").desc()))
        ).where(F.col("_r") == 1).withColumnsRenamed({name: f"_{name}" for name in GROUP})
        # An unknown agency is a group like any other.
        same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in GROUP]
        new = touched.join(latest, same, "left").select(
            *GROUP,
            (F.coalesce(F.col("OrderCounter"), F.lit(0)) + F.col("d_o")).cast("long").alias("OrderCounter"),
            (F.coalesce(F.col("BindCounter"), F.lit(0)) + F.col("d_b")).cast("long").alias("BindCounter"),
        )
        (new.withColumn("batch", F.lit(batch_name(batch_id)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("reportType", "order_year", "order_month", "batch")
         .parquet(folder(out_root, "counters")))
        touched.unpersist()
        moved.unpersist()

    return handle


def current_counters(spark: SparkSession, out_root: str) -> DataFrame:
    """Current counter rows: each group's latest value; groups at zero are left out."""
    rows = read_or_empty(spark, folder(out_root, "counters"), _COUNTS_SCHEMA)
    latest = rows.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.col("batch").desc()))
    ).where((F.col("_r") == 1) & (F.col("OrderCounter") > 0))
    return latest.select(
        counter_pk(F.col("reportType")).alias("PK"),
        counter_sk(F.col("order_month"), F.col("order_year"), F.col("producerCode")).alias("SK"),
        "OrderCounter", "BindCounter",
        bind_ratio(F.col("BindCounter"), F.col("OrderCounter")).alias("BindRatio"),
    )


def run_bind_counters(spark: SparkSession, source: str, out_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_stream(spark, source, CHANGES_SCHEMA, max_files_per_trigger)
    run_available(counter_events(stream).writeStream.foreachBatch(apply_events(spark, out_root)),
                  folder(out_root, "checkpoints", "counters"))
    return current_counters(spark, out_root)
