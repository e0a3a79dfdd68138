"""Jobs over whole billing cycles, and the item store beside the ledger."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import billing as B
from ..operators import changes as CH
from ..operators import cycles as CY
from ..operators import intake as I
from ..operators import item_store as S
from ..operators import quote_history as H
from ..operators.ordering import number_rows_within
from ..sources.tables import read_table
from ..sources.workdir import dir_for_input, shared_dir
from .billing_jobs import DEFAULT_RUN

#: The day whose open cycles ``open_cycle_watch`` looks at.
WATCH_DAY = "20230215"


def cycle_true_up(spark: SparkSession, root: str) -> DataFrame:
    """Credit or extra charge of each agency and closed cycle by what the ledger learned since."""
    return CY.cycle_true_up(read_table(spark, root, "quote_ledger"))


def open_cycle_watch(spark: SparkSession, root: str) -> DataFrame:
    """What agencies would owe for the cycles open on a day, and the policies that would waive it."""
    return CY.open_cycle_watch(read_table(spark, root, "quote_ledger"), WATCH_DAY)


def agency_statement(spark: SparkSession, root: str) -> DataFrame:
    """The statement sent to each agency for the run: its quotes, their cost, waivers and the amount owed.

    Written with each agency's lines together and in order; a very large agency spans several files.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    states = B.quote_state(B.monthly_extract(read_table(spark, root, "quote_ledger"), DEFAULT_RUN))
    txn = B.report_rows(states.withColumn("nameless", F.col("quoteID").isNull()), ["nameless"])
    lines = CY.agency_statement(txn, DEFAULT_RUN.threshold, keep=["nameless"])
    lines = number_rows_within(lines, ["producerCode"], [F.col("kind"), F.col("nameless").desc(), F.col("quoteId")], parts, "line_no")
    out = shared_dir(spark, "agency_statement", f"report_type={DEFAULT_RUN.report_type.lower()}", f"cycle={DEFAULT_RUN.close_yyyymm}")
    lines = lines.select(
        "producerCode", "line_no", "kind", "quoteId", "baseState", "quoteDate", "policyNumber", "drivers", "costPerReport",
        "report_cost", "waiver", "amount", "bind_ratio")
    lines.repartitionByRange(parts, "producerCode", "line_no").sortWithinPartitions("producerCode", "line_no").write.mode(
        "overwrite").parquet(out)
    return spark.read.schema(lines.schema).parquet(out)


def item_store_restore(spark: SparkSession, root: str) -> DataFrame:
    """The item store after its whole change feed, written as a snapshot; unusable changes are set aside."""
    out = shared_dir(spark, "item_store_restore")
    usable, aside = S.usable_changes(read_table(spark, root, "item_changes"))
    aside.write.mode("overwrite").parquet(os.path.join(out, "set_aside"))
    items = S.restore_items(usable)
    items.write.mode("overwrite").parquet(os.path.join(out, "items"))
    return spark.read.schema(items.schema).parquet(os.path.join(out, "items"))


def quote_flow_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Quotes that were lost or differ between accepted saves, published events and the ledger."""
    return S.reconcile_quotes(
        I.save_flatten(read_table(spark, root, "quote_requests")),
        CH.published(CH.classified(read_table(spark, root, "item_changes"))),
        read_table(spark, root, "quote_ledger"))


def price_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Credit or extra charge of each agency and order month by the prices that held when reports were ordered.

    The quotes are written with both prices, those to correct under ``repriced=true``; each run has its own folder.
    """
    out = os.path.join(dir_for_input(spark, "price_corrections", root), f"run={uuid.uuid4().hex}")
    quotes = CY.quotes_at_right_price(read_table(spark, root, "quote_ledger"), read_table(spark, root, "price_history"))
    quotes.write.partitionBy("repriced").parquet(out)
    return CY.price_corrections(spark.read.schema(quotes.schema).parquet(out))


def unbilled_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Unbound quotes whose reports no cycle ever charges for, with the reason."""
    return CY.unbilled_quotes(read_table(spark, root, "quote_ledger"))


def quote_history(spark: SparkSession, root: str) -> DataFrame:
    """Every quote's agency, policy, drivers and price as periods.

    The stored history gains the ledger's days that it doesn't hold yet; rows that lack the quote id or
    the timestamp are set aside.
    """
    out = dir_for_input(spark, "quote_history", root)
    ledger = read_table(spark, root, "quote_ledger")
    H.add_days(H.unplaced_rows(ledger), os.path.join(out, "set_aside"))
    return H.quote_periods(H.add_days(H.moments(ledger), os.path.join(out, "moments")))
