"""Every quote's history as periods, kept up to date as days of the ledger arrive.

A quote's state is its agency, policy, drivers and price. What is stored is the state at each moment
that the ledger tells of, in a table that only gains rows: a late row can then fall anywhere in a
quote's past, split a period or join two, and nothing stored has to be rewritten for it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.insert_only import read_rows

QUOTE = ["quoteID", "report_type"]
STATE = ["producerCode", "policyNumber", "totalOrderedDrivers", "costPerReport"]
DAY = "ingestion_yyyymmdd"

_PLACED = "quoteID IS NOT NULL AND currenttimestamp IS NOT NULL"


def moments(ledger: DataFrame) -> DataFrame:
    """What each ingestion day tells of each quote and moment. Of several rows for one moment that with the
    greatest correlation id counts, then the greatest state, null least; so repeats change nothing."""
    return ledger.where(_PLACED).groupBy(DAY, "quoteID", F.upper("reportType").alias("report_type"), "currenttimestamp").agg(
        F.max(F.struct("correlationId", *STATE)).alias("told"))


def unplaced_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows that no history can hold: they lack the quote id or the timestamp."""
    return ledger.where(f"NOT ({_PLACED})")


def add_days(rows: DataFrame, path: str) -> DataFrame:
    """Add those ``rows`` to the table at ``path`` whose ingestion day it doesn't hold; returns the whole table.

    Days arrive whole and in any order. A day that comes again, alone or with others, adds nothing.
    """
    spark = rows.sparkSession
    held = read_rows(spark, path, rows.schema).select(DAY).distinct()
    rows.join(held, DAY, "left_anti").select(*rows.columns).write.parquet(f"{path}/insert={uuid.uuid4().hex}")
    return read_rows(spark, path, rows.schema)


def quote_periods(moments: DataFrame) -> DataFrame:
    """Each quote's longest runs of moments with equal state, as periods that follow each other without a gap.

    ``valid_to`` is null for the last one; ``updates`` counts the moments. A null agency or policy is ''.
    """
    blank = lambda name: F.coalesce(F.col("told")[name], F.lit("")).alias(name)
    state = F.struct(blank("producerCode"), blank("policyNumber"), "told.totalOrderedDrivers", "told.costPerReport")
    in_time = Window.partitionBy(*QUOTE).orderBy("currenttimestamp")
    told = moments.groupBy(*QUOTE, "currenttimestamp").agg(F.max("told").alias("told")).select(*QUOTE, "currenttimestamp", state.alias("state"))
    changed = told.withColumn("changed", ~F.col("state").eqNullSafe(F.lag("state").over(in_time)))
    # The quote's moments lie in one partition by now, so neither the grouping nor the last window moves them.
    periods = changed.withColumn("period", F.count_if("changed").over(in_time)).groupBy(*QUOTE, "period").agg(
        F.min("currenttimestamp").alias("valid_from"), F.first("state").alias("state"), F.count("*").alias("updates"))
    following = F.lead("valid_from").over(Window.partitionBy(*QUOTE).orderBy("valid_from"))
    return periods.select(*QUOTE, "valid_from", following.alias("valid_to"), "state.*", "updates")
