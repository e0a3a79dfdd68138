"""Agency bind counters: stored items, lookups and reconciliation with the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import constants as C
from ..functions.keys import counter_sk_parts
from . import monthly as M


def stored_counters(counters: DataFrame) -> DataFrame:
    """Stored counter items keyed by (report_type, order_year, order_month, producerCode).

    Only keys of the billed types are read; rows with a null counter count as absent;
    where two stored keys name the same month (``1`` and ``01``) the latest write wins.
    """
    month, year, producer = counter_sk_parts(F.col("SK"))
    rtype = F.when(
        F.col("PK").isin(*[C.COUNTER_PK_PREFIX + t for t in C.REPORT_TYPES]),
        F.substring(F.col("PK"), len(C.COUNTER_PK_PREFIX) + 1, 16),
    )
    keyed = counters.select(
        rtype.alias("report_type"), year.alias("order_year"), month.alias("order_month"),
        producer.alias("producerCode"), "OrderCounter", "BindCounter", "updatedAt",
    ).where(
        F.col("report_type").isNotNull() & F.col("order_year").isNotNull() & F.col("order_month").isNotNull()
        & F.col("producerCode").isNotNull() & F.col("OrderCounter").isNotNull() & F.col("BindCounter").isNotNull()
    )
    return keyed.groupBy("report_type", "order_year", "order_month", "producerCode").agg(
        F.max(F.struct("updatedAt", "OrderCounter", "BindCounter")).alias("_s")
    ).select(
        "report_type", "order_year", "order_month", "producerCode",
        F.col("_s.OrderCounter").cast("bigint").alias("stored_orders"),
        F.col("_s.BindCounter").cast("bigint").alias("stored_binds"),
    )


def counters_reconciliation(ledger: DataFrame, counters: DataFrame) -> DataFrame:
    """Stored counters against counters recomputed from the ledger for every month."""
    computed = M.every_month_billing(ledger).select(
        "report_type",
        (F.col("order_yyyymm") / 100).cast("int").alias("order_year"),
        (F.col("order_yyyymm") % 100).cast("int").alias("order_month"),
        "producerCode",
        F.col("orderCounter").alias("computed_orders"),
        F.col("bindCounter").alias("computed_binds"),
    )
    keys = ["report_type", "order_year", "order_month", "producerCode"]
    joined = stored_counters(counters).join(computed, keys, "full_outer")
    status = (
        F.when(F.col("stored_orders").isNull(), F.lit("computed_only"))
        .when(F.col("computed_orders").isNull(), F.lit("stored_only"))
        .when((F.col("stored_orders") == F.col("computed_orders")) & (F.col("stored_binds") == F.col("computed_binds")),
              F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return joined.select(*keys, "stored_orders", "stored_binds", "computed_orders", "computed_binds",
                         status.alias("status"))


def bind_ratio_lookup(lookups: DataFrame, counters: DataFrame) -> DataFrame:
    """Answer lookups from the stored counters.

    A missing parameter counts as ''; month and year compare as integers (``01`` is
    ``1``, non-numeric never matches), type and agency as exact text. The counters are
    first reduced to one row per key (latest write), so each lookup matches at most one.
    """
    month, year, producer = counter_sk_parts(F.col("SK"))
    latest = (
        counters.select(F.col("PK").alias("_pk"), month.alias("_m"), year.alias("_y"), producer.alias("_p"),
                        "updatedAt", "OrderCounter", "BindCounter", "BindRatio")
        .where(F.col("_m").isNotNull() & F.col("_y").isNotNull() & F.col("_p").isNotNull())
        .groupBy("_pk", "_m", "_y", "_p")
        .agg(F.max(F.struct("updatedAt", "OrderCounter", "BindCounter", "BindRatio")).alias("_s"))
    )
    keyed = lookups.select(
        "lookup_id",
        F.concat(F.lit(C.COUNTER_PK_PREFIX), F.coalesce(F.col("reporttype"), F.lit(""))).alias("_pk"),
        F.coalesce(F.col("ordermonth"), F.lit("")).try_cast("int").alias("_m"),
        F.coalesce(F.col("orderyear"), F.lit("")).try_cast("int").alias("_y"),
        F.coalesce(F.col("producercode"), F.lit("")).alias("_p"),
    )
    return keyed.join(latest, ["_pk", "_m", "_y", "_p"], "left").select(
        "lookup_id",
        F.col("_s").isNotNull().alias("found"),
        F.col("_s.OrderCounter").cast("bigint").alias("OrderCounter"),
        F.col("_s.BindCounter").cast("bigint").alias("BindCounter"),
        F.col("_s.BindRatio").cast("int").alias("BindRatio"),
    )
