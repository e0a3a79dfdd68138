"""Per-quote and per-agency billing of one run (or of many runs keyed by a run key).

The business rule, for one report type and order month:

1. the extract: ledger rows of the type ingested inside the run's window whose
   ``firstOrderDate`` falls in the order month;
2. per quote, the latest row decides state, price and binding, while the driver count
   is the most drivers ordered on any of the quote's rows;
3. a quote whose latest row has a policy number is bound and its cost is waived;
4. per agency, ``bindRatio = round_half_even(bound / quotes * 100)``;
5. an agency at or above the threshold owes nothing, any other owes the sum of
   ``drivers * costPerReport`` over its unwaived quotes, rounded once to cents.

Every function accepts ``keys``: extra grouping columns (a run key) so that many runs
are billed in one plan without their quotes mixing. The fused ``transaction_report``
and ``aggregate_report`` each need one shuffle (by quote, then by agency); partial
aggregation before the shuffle absorbs very large agencies and the null-quote group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import constants as C
from ..functions.numbers import bind_ratio, cents, money, percent_text
from ..sources.ledger import ledger_scan
from .runs import Run

# Columns of the latest row that the transaction report keeps, in report order.
LATEST_REPORT_COLUMNS = [
    "baseState", "producerCode", "reportType", "costPerReport",
    "quoteDate", "policyNumber", "policyIssueDate",
]


def monthly_extract(ledger: DataFrame, run: Run) -> DataFrame:
    """Ledger rows of the run: its type, ingested in its window, ordered in its month.

    A null ``firstOrderDate`` drops the row. All bounds are literals so that they reach
    the scan as partition and Parquet filters.
    """
    return ledger_scan(ledger, run.report_type, run.ingestion_from, run.ingestion_to).where(
        F.col("firstOrderDate").between(F.lit(run.order_first), F.lit(run.order_last))
    )


def cycle_filter(ledger: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Rows ingested in ``[start_date, end_date]`` whose order date is in the start month.

    No type filter. Bounds are ``yyyyMMdd`` text; a bad bound keeps nothing.
    """
    from .runs import _parse_day

    try:
        start = _parse_day(start_date, "start_date")
        end = int(_parse_day(end_date, "end_date").strftime("%Y%m%d"))
    except ValueError:
        return ledger.limit(0)
    probe = Run("MVR", start.strftime("%Y%m%d"), str(end))
    return ledger.where(
        F.col("ingestion_yyyymmdd").between(F.lit(probe.ingestion_from), F.lit(end))
        & F.col("firstOrderDate").between(F.lit(probe.order_first), F.lit(probe.order_last))
    )


def latest_order_key() -> list[Column]:
    """Sort key of "latest": a null timestamp counts as greatest, then the timestamp,
    then the greatest correlation id (null least)."""
    ts = F.col("currenttimestamp")
    return [ts.isNull().alias("_ts_null"), ts.alias("_ts"), F.col("correlationId").alias("_cid")]


def _latest_struct(columns: Sequence[str]) -> Column:
    # ``max`` over a struct compares field by field with nulls least, so the first
    # fields rank the rows and the row itself breaks any remaining tie the same way
    # on every run. It is an ordinary aggregate, so it is combined map-side.
    return F.max(F.struct(*latest_order_key(), F.struct(*[F.col(c) for c in columns]).alias("row")))


def latest_per_quote(extract: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """The latest row of each quote (null quote ids form one group), listed columns only."""
    cols = [c for c in columns if c != "quoteID"]
    return (
        extract.groupBy(*keys, "quoteID")
        .agg(_latest_struct(cols).alias("_l"))
        .select(*keys, "quoteID", *[F.col("_l.row")[c].alias(c) for c in cols])
    )


def max_drivers_per_quote(extract: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Most drivers ordered on any row of each quote, nulls ignored.

    The ledger's own ``orderedDriversForCurrReq`` is not used; the maximum of
    ``totalOrderedDrivers`` is reported under that name.
    """
    return extract.groupBy(*keys, "quoteID").agg(
        F.max("totalOrderedDrivers").alias("orderedDriversForCurrReq")
    )


def attach_driver_count(latest: DataFrame, maxima: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Left join of latest rows and driver maxima on the quote id, null matching null."""
    cond = [latest[k] == maxima[k] for k in keys] + [latest["quoteID"].eqNullSafe(maxima["quoteID"])]
    return latest.join(maxima, cond, "left").select(
        latest["*"], maxima["orderedDriversForCurrReq"]
    )


def report_conform(latest: DataFrame) -> DataFrame:
    """The nine transaction report columns with report spellings; ``waived`` is null."""
    return latest.select(
        "baseState", "producerCode", "reportType", F.col("quoteID").alias("quoteId"),
        "costPerReport", "quoteDate", "policyNumber", "policyIssueDate",
        F.lit(None).cast("string").alias("waived"),
    )


def is_policy(policy: Column) -> Column:
    """A policy number is present when it is neither null nor ''; any other text counts."""
    return policy.isNotNull() & (policy != "")


def waiver_flag(df: DataFrame) -> DataFrame:
    """``waived``: 'Y' when the latest row has a policy number; else an existing value, else 'N'.

    ``policyIssued`` is never consulted.
    """
    existing = F.col("waived") if "waived" in df.columns else F.lit(None).cast("string")
    return df.withColumn(
        "waived", F.when(is_policy(F.col("policyNumber")), F.lit("Y")).otherwise(F.coalesce(existing, F.lit("N")))
    )


def report_defaults(df: DataFrame, quote_col: str = "quoteId") -> DataFrame:
    """Null text becomes '', a null cost 0 and a null driver count 0 (always 0 for the null quote)."""
    out = df
    for c in ("baseState", "producerCode", "reportType", "policyNumber"):
        if c in out.columns:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit("")))
    if "costPerReport" in out.columns:
        out = out.withColumn("costPerReport", F.coalesce(F.col("costPerReport").cast("double"), F.lit(0.0)))
    if "orderedDriversForCurrReq" in out.columns:
        out = out.withColumn(
            "orderedDriversForCurrReq",
            F.when(F.col(quote_col).isNull(), F.lit(0))
            .otherwise(F.coalesce(F.col("orderedDriversForCurrReq"), F.lit(0)))
            .cast("bigint"),
        )
    return out.withColumn(quote_col, F.coalesce(F.col(quote_col), F.lit("")))


def state(extra_latest: Sequence[str] = (), known: Column | None = None) -> Column:
    """What a report needs of a quote, as an aggregate: ``struct<_latest, _drivers>``, its latest row and
    most drivers. With ``known`` only rows that meet it count; without any ``_latest`` is null."""
    cols = [*LATEST_REPORT_COLUMNS, *(c for c in extra_latest if c not in LATEST_REPORT_COLUMNS)]
    ranked = F.struct(*latest_order_key(), F.struct(*[F.col(c) for c in cols]).alias("row"))
    drivers = F.col("totalOrderedDrivers")
    if known is not None:
        ranked, drivers = F.when(known, ranked), F.when(known, drivers)
    return F.struct(F.max(ranked).alias("_latest"), F.max(drivers).alias("_drivers"))


def quote_state(extract: DataFrame, keys: Sequence[str] = (), extra_latest: Sequence[str] = ()) -> DataFrame:
    """The ``state`` of every quote. Both of its parts are maxima, so the states of parts of the
    ledger can be merged (``merge_states``)."""
    return extract.groupBy(*keys, "quoteID").agg(state(extra_latest).alias("_state")).select(*keys, "quoteID", "_state.*")


def merge_states(states: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One state per quote from those of parts of the ledger."""
    return states.groupBy(*keys, "quoteID").agg(F.max("_latest").alias("_latest"), F.max("_drivers").alias("_drivers"))


def report_rows(states: DataFrame, keys: Sequence[str] = (), extra_latest: Sequence[str] = ()) -> DataFrame:
    """The transaction report of quote states, with ``keys`` before and ``extra_latest`` after its ten columns."""
    latest = lambda c: F.col("_latest.row")[c]
    return states.select(
        *keys,
        F.coalesce(latest("baseState"), F.lit("")).alias("baseState"),
        F.coalesce(latest("producerCode"), F.lit("")).alias("producerCode"),
        F.coalesce(latest("reportType"), F.lit("")).alias("reportType"),
        F.coalesce(F.col("quoteID"), F.lit("")).alias("quoteId"),
        F.coalesce(latest("costPerReport"), F.lit(0.0)).alias("costPerReport"),
        latest("quoteDate").alias("quoteDate"),
        F.coalesce(latest("policyNumber"), F.lit("")).alias("policyNumber"),
        latest("policyIssueDate").alias("policyIssueDate"),
        F.when(is_policy(latest("policyNumber")), F.lit("Y")).otherwise(F.lit("N")).alias("waived"),
        F.when(F.col("quoteID").isNull(), F.lit(0))
        .otherwise(F.coalesce(F.col("_drivers"), F.lit(0)))
        .cast("bigint")
        .alias("orderedDriversForCurrReq"),
        *[latest(c).alias(c) for c in extra_latest if c not in LATEST_REPORT_COLUMNS],
    )


def transaction_report(
    extract: DataFrame, keys: Sequence[str] = (), extra_latest: Sequence[str] = ()
) -> DataFrame:
    """One billing row per quote, in one aggregation (one shuffle by quote).

    ``extra_latest`` adds further columns of the latest row (e.g. ``currenttimestamp``,
    ``lob``) for jobs that need them; the report itself has ten columns.
    """
    return report_rows(quote_state(extract, keys, extra_latest), keys, extra_latest)


def quote_amount(drivers: Column, cost: Column) -> Column:
    """Exact charge of a quote: drivers times the price of one report."""
    return drivers.cast("bigint") * money(cost)


def producer_order_bind_counts(txn: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per agency: quotes (``orderCounter``) and quotes with a policy number (``bindCounter``)."""
    return txn.groupBy(*keys, "producerCode").agg(
        F.count(F.lit(1)).alias("orderCounter"),
        F.count_if(F.col("policyNumber") != "").alias("bindCounter"),
    )


def producer_bind_ratio(counts: DataFrame) -> DataFrame:
    """Add the whole-number bind percentage ``bind_ratio``."""
    return counts.withColumn("bind_ratio", bind_ratio(F.col("bindCounter"), F.col("orderCounter")))


def attach_bind_ratio(txn: DataFrame, ratios: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Left join that puts each agency's counters and ratio on each of its quotes.

    The right side has one row per agency; adaptive execution broadcasts it when small.
    """
    return txn.join(ratios, [*keys, "producerCode"], "left")


def quote_charge_column(ratio: Column, waived: Column, drivers: Column, cost: Column, threshold) -> Column:
    """Charge of one quote: 0 at or above the threshold; else drivers * cost when waived
    is 'N', 0 when 'Y', null for any other value (exact decimal)."""
    amount = quote_amount(drivers, cost)
    return (
        F.when(ratio >= F.lit(threshold), F.lit(0))
        .when(waived == "N", amount)
        .when(waived == "Y", F.lit(0))
    )


def quote_charge(with_ratio: DataFrame, threshold=C.DEFAULT_THRESHOLD) -> DataFrame:
    """Per quote: ``totalAmount`` (exact decimal) given the agency's ratio and the threshold."""
    return with_ratio.withColumn(
        "totalAmount",
        quote_charge_column(
            F.col("bind_ratio"), F.col("waived"), F.col("orderedDriversForCurrReq"),
            F.col("costPerReport"), threshold,
        ),
    )


def producer_total(charged: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per agency: exact sum of quote charges, rounded half-even to cents once; 0 if none."""
    return charged.groupBy(*keys, "producerCode").agg(
        F.coalesce(cents(F.sum("totalAmount")), F.lit(0.0)).alias("totalAmount")
    )


def attach_totals(ratios: DataFrame, totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Join totals back to ratios; a missing total is 0."""
    return ratios.join(totals, [*keys, "producerCode"], "left").select(
        *keys, "producerCode", "bind_ratio", F.coalesce(F.col("totalAmount"), F.lit(0.0)).alias("totalAmount")
    )


def producer_billing(txn: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per agency in one aggregation: counters, ratio and the exact unwaived gross."""
    gross = F.sum(
        F.when(F.col("waived") == "N", quote_amount(F.col("orderedDriversForCurrReq"), F.col("costPerReport")))
    )
    return (
        txn.groupBy(*keys, "producerCode")
        .agg(
            F.count(F.lit(1)).alias("orderCounter"),
            F.count_if(F.col("policyNumber") != "").alias("bindCounter"),
            gross.alias("gross"),
        )
        .withColumn("bind_ratio", bind_ratio(F.col("bindCounter"), F.col("orderCounter")))
    )


def bill_amount(ratio: Column, gross: Column, threshold) -> Column:
    """Amount owed: 0 at or above the threshold, else the gross rounded to cents."""
    return F.when(ratio >= F.lit(threshold), F.lit(0.0)).otherwise(F.coalesce(cents(gross), F.lit(0.0)))


def aggregate_report(txn: DataFrame, threshold=C.DEFAULT_THRESHOLD, keys: Sequence[str] = ()) -> DataFrame:
    """Per agency: ``bindRatio`` text, ``totalAmount`` owed, and both counters."""
    return producer_billing(txn, keys).select(
        *keys,
        "producerCode",
        percent_text(F.col("bind_ratio")).alias("bindRatio"),
        bill_amount(F.col("bind_ratio"), F.col("gross"), threshold).alias("totalAmount"),
        "orderCounter",
        "bindCounter",
    )
