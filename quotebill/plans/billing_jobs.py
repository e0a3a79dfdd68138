"""Jobs around one billing run: extract, per-quote and per-agency reports and their parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import constants as C
from ..functions.numbers import lenient_double, lenient_int, percent_text, percent_value
from ..operators import billing as B
from ..operators import runs as R
from ..sources.ledger import ledger_scan as scan_ledger
from ..sources.tables import read_table

# The run the single-run jobs bill: MVR orders of January 2023, ingested up to the
# cycle close on March 31, threshold 50.
DEFAULT_RUN = R.make_run("MVR", "20230101", "20230331", C.DEFAULT_THRESHOLD)


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_ledger")


def _extract(spark: SparkSession, root: str, run: R.Run = DEFAULT_RUN) -> DataFrame:
    return B.monthly_extract(_ledger(spark, root), run)


def _txn(spark: SparkSession, root: str, run: R.Run = DEFAULT_RUN, extra=()) -> DataFrame:
    return B.transaction_report(_extract(spark, root, run), extra_latest=extra)


def ledger_scan(spark: SparkSession, root: str) -> DataFrame:
    """One report type's ledger rows over a range of ingestion days, fixed schema."""
    run = DEFAULT_RUN
    return scan_ledger(_ledger(spark, root), run.report_type, run.ingestion_from, run.ingestion_to).select(
        "quoteID", "producerCode", "reportType", "currenttimestamp", "firstOrderDate",
        "totalOrderedDrivers", "costPerReport", "policyNumber", "correlationId", "ingestion_yyyymmdd",
    )


def cycle_filter(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows inside a run's ingestion window and order month, any report type."""
    run = DEFAULT_RUN
    return B.cycle_filter(_ledger(spark, root), run.start_date, run.end_date).select(
        "quoteID", "producerCode", "reportType", "firstOrderDate", "currenttimestamp",
        "correlationId", "ingestion_yyyymmdd",
    )


def billing_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Each requested run resolved into order month, close month and ingestion bounds."""
    return R.billing_cycle(read_table(spark, root, "report_runs"))


def month_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last day of each requested run's order month."""
    return R.month_bounds(read_table(spark, root, "report_runs"))


def max_drivers_per_quote(spark: SparkSession, root: str) -> DataFrame:
    """Most drivers ordered on any row of each quote of the run."""
    return B.max_drivers_per_quote(_extract(spark, root))


LATEST_COLUMNS = [
    "quoteID", "producerCode", "baseState", "reportType", "currenttimestamp", "correlationId",
    "costPerReport", "policyNumber", "quoteDate", "policyIssueDate",
]


def latest_per_quote(spark: SparkSession, root: str) -> DataFrame:
    """The latest row of each quote of the run."""
    return B.latest_per_quote(_extract(spark, root), LATEST_COLUMNS)


def report_conform(spark: SparkSession, root: str) -> DataFrame:
    """Latest rows shaped to the transaction report's nine columns."""
    return B.report_conform(B.latest_per_quote(_extract(spark, root), LATEST_COLUMNS))


def waiver_flag(spark: SparkSession, root: str) -> DataFrame:
    """Each quote of the run with its waiver flag."""
    latest = B.latest_per_quote(_extract(spark, root), LATEST_COLUMNS)
    return B.waiver_flag(latest.select("quoteID", "policyNumber")).select("quoteID", "policyNumber", "waived")


def attach_driver_count(spark: SparkSession, root: str) -> DataFrame:
    """Latest rows with the quote's maximum ordered-driver count."""
    ext = _extract(spark, root)
    latest = B.latest_per_quote(ext, ["quoteID", "producerCode", "currenttimestamp"])
    return B.attach_driver_count(latest, B.max_drivers_per_quote(ext)).select(
        "quoteID", "producerCode", "currenttimestamp", "orderedDriversForCurrReq"
    )


def report_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Per-quote rows with the transaction report's defaults filled in."""
    ext = _extract(spark, root)
    joined = B.attach_driver_count(B.latest_per_quote(ext, LATEST_COLUMNS), B.max_drivers_per_quote(ext))
    out = B.report_defaults(joined.withColumnRenamed("quoteID", "quoteId"))
    return out.select(
        "quoteId", "baseState", "producerCode", "reportType", "policyNumber", "costPerReport",
        "orderedDriversForCurrReq",
    )


def transaction_report(spark: SparkSession, root: str) -> DataFrame:
    """One billing row per quote of the run."""
    return _txn(spark, root)


def producer_order_bind_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each agency's quotes and bound quotes in the run."""
    return B.producer_order_bind_counts(_txn(spark, root))


def producer_bind_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Each agency's counters and whole-number bind percentage."""
    return B.producer_bind_ratio(B.producer_order_bind_counts(_txn(spark, root)))


def attach_bind_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Every quote of the run with its agency's counters and ratio."""
    txn = _txn(spark, root)
    ratios = B.producer_bind_ratio(B.producer_order_bind_counts(txn))
    return B.attach_bind_ratio(txn, ratios).select(
        "quoteId", "producerCode", "orderCounter", "bindCounter", "bind_ratio"
    )


def _charged(spark: SparkSession, root: str, run: R.Run = DEFAULT_RUN) -> DataFrame:
    txn = _txn(spark, root, run)
    ratios = B.producer_bind_ratio(B.producer_order_bind_counts(txn))
    return B.quote_charge(B.attach_bind_ratio(txn, ratios), run.threshold)


def quote_charge(spark: SparkSession, root: str) -> DataFrame:
    """Each quote's charge given its agency's ratio and the threshold."""
    return _charged(spark, root).select(
        "quoteId", "producerCode", "bind_ratio", "waived", F.col("totalAmount").cast("double").alias("totalAmount")
    )


def producer_total(spark: SparkSession, root: str) -> DataFrame:
    """Each agency's quote charges summed exactly and rounded once to cents."""
    return B.producer_total(_charged(spark, root))


def attach_totals(spark: SparkSession, root: str) -> DataFrame:
    """Agency ratios with their totals joined back."""
    txn = _txn(spark, root)
    ratios = B.producer_bind_ratio(B.producer_order_bind_counts(txn))
    totals = B.producer_total(B.quote_charge(B.attach_bind_ratio(txn, ratios), DEFAULT_RUN.threshold))
    return B.attach_totals(ratios, totals)


def aggregate_report(spark: SparkSession, root: str) -> DataFrame:
    """Per agency: bind ratio text, amount owed and counters for the run."""
    return B.aggregate_report(_txn(spark, root), DEFAULT_RUN.threshold)


def percent_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored bind ratios written as percent text and read back."""
    counters = read_table(spark, root, "producer_counters")
    text = percent_text(F.col("BindRatio"))
    return counters.select("PK", "SK", text.alias("ratio_text"), percent_value(text).alias("ratio_back"))


def lenient_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Driver counts and costs of the run's extract written as text and read back leniently."""
    ext = _extract(spark, root)
    as_text = ext.select(
        "quoteID", "correlationId",
        F.coalesce(F.col("totalOrderedDrivers").cast("string"), F.lit("")).alias("drivers_text"),
        F.coalesce(F.col("costPerReport").cast("string"), F.lit("")).alias("cost_text"),
    )
    return as_text.select(
        "quoteID", "correlationId",
        lenient_int(F.col("drivers_text")).alias("drivers"),
        lenient_double(F.col("cost_text")).alias("cost"),
    )


def monthly_extract(spark: SparkSession, root: str) -> DataFrame:
    """The run's extract: all ledger columns of the rows the run bills."""
    return _extract(spark, root)
