"""The quote item store seen from its change feed, and beside the calls and the ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import constants as C
from ..functions.tagged import read_members, text_of
from .billing import is_policy
from .changes import first_arrivals


def usable_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Changes that can be replayed, with their item's ``PK`` and ``SK``, and the others with a ``reason``.

    Of a record delivered again only the first arrival counts. A change needs both keys as text and, unless
    it removes the item, an image.
    """
    keys = read_members(F.col("keys"))
    read = first_arrivals(changes).select("*", F.inline(F.array(F.struct(keys.alias("_keys"))))).select(
        "*", text_of(F.col("_keys")["PK"]).alias("PK"), text_of(F.col("_keys")["SK"]).alias("SK")).drop("_keys")
    reason = (
        F.when(F.col("PK").isNull(), "missing_PK")
        .when(F.col("SK").isNull(), "missing_SK")
        .when((F.col("event_name") != C.EVENT_REMOVE) & F.col("new_image").isNull(), "missing_image")
    )
    judged = read.withColumn("reason", reason)
    return judged.where("reason is null").drop("reason"), judged.where("reason is not null")


def restore_items(usable: DataFrame, until: dt.datetime | None = None) -> DataFrame:
    """The items as they stood at ``until`` (a zone-free time; None: after the whole feed).

    An item is what its last change left: nothing if that removed it, however often it existed
    before. ``changes`` counts all of the item's changes up to then.
    """
    if until is not None:
        usable = usable.where(F.col("created_at") <= F.lit(until).cast("timestamp_ntz"))
    last = F.max(F.struct("seq", "record_id", "created_at", "event_name", "new_image"))
    items = usable.groupBy("PK", "SK").agg(last.alias("last"), F.count("*").alias("changes"))
    return items.where(F.col("last.event_name") != C.EVENT_REMOVE).select(
        "PK", "SK", "last.record_id", "last.seq", F.col("last.created_at").alias("changed_at"), "changes",
        F.col("last.new_image").alias("image"))


def reconcile_quotes(saves: DataFrame, events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each quote's agency and binding by accepted saves, by published events and by the ledger.

    The three tables are cut to the same columns, stacked and reduced in one aggregation: the
    latest row of a quote and type in each place is a maximum. Rows without a quote id or
    type are left out.
    """
    places = {
        "save": (saves, "producerCode", ["received_at", "request_id"]),
        "event": (events, "key", ["seq", "record_id"]),
        "ledger": (ledger, "producerCode", [F.col("currenttimestamp").isNull().alias("untimed"), "currenttimestamp", "correlationId"]),
    }
    stacked = None
    for place, (rows, producer, order) in places.items():
        state = F.struct(*order, F.coalesce(producer, F.lit("")).alias("producer"), F.coalesce(is_policy(F.col("policyNumber")), F.lit(False)).alias("bound"))
        rows = rows.where(F.col("quoteID").isNotNull() & F.col("reportType").isNotNull()).select(
            "quoteID", F.upper("reportType").alias("report_type"), state.alias(place))
        stacked = rows if stacked is None else stacked.unionByName(rows, allowMissingColumns=True)
    latest = stacked.groupBy("quoteID", "report_type").agg(*[F.max(p).alias(p) for p in places])
    alike = lambda field: (F.col(f"save.{field}") == F.col(f"event.{field}")) & (F.col(f"event.{field}") == F.col(f"ledger.{field}"))
    absent: Column = F.col("save").isNull() | F.col("event").isNull() | F.col("ledger").isNull()
    status = F.when(absent, "missing").when(alike("producer") & alike("bound"), "match").otherwise("differs")
    return latest.select(
        "quoteID", "report_type", *[F.col(f"{p}.producer").alias(f"{p}_producer") for p in places],
        *[F.col(f"{p}.bound").alias(f"{p}_bound") for p in places], status.alias("status"))
