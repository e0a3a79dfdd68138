"""Reports built on the per-quote and per-agency billing of one or many runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .. import constants as C
from ..functions.dates import cycle_close_date, yyyymm, yyyymmdd
from ..functions.numbers import cents, money
from . import billing as B
from .runs import Run

RUN_KEYS = ["report_type", "order_yyyymm"]


def run_statistics(extract: DataFrame) -> DataFrame:
    """Rows, distinct quotes and agencies and the outcome of each stage of one run, from one scan of its extract.

    A quote is billed to the agency of its latest row, so what is known of each quote and agency tells
    of all stages. In reports, but not in the extract, a null quote or agency is ''.
    """
    pairs = extract.groupBy("quoteID", "producerCode").agg(F.count("*").alias("rows"), B.state()["_latest"].alias("latest"))
    billed = F.col("latest").eqNullSafe(F.max("latest").over(Window.partitionBy("quoteID")))
    quotes = lambda kind: F.count_if(F.col("billed") & F.coalesce(kind, F.lit(False)))
    agencies = pairs.withColumn("billed", billed).groupBy("producerCode").agg(
        F.sum("rows").alias("rows"), F.count_if("billed").alias("lines"), quotes(F.col("quoteID") != "").alias("named"),
        quotes(F.col("quoteID") == "").alias("blank"), quotes(F.col("quoteID").isNull()).alias("unknown"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    some = lambda column: F.when(column > 0, 1).otherwise(0)
    named_agency = F.coalesce(F.col("producerCode") != "", F.lit(False))
    run = agencies.agg(
        *[total(name).alias(name) for name in ("rows", "lines", "named", "blank", "unknown")],
        F.count("producerCode").alias("producers"),
        (F.count_if(named_agency & (F.col("lines") > 0)) + some(F.count_if(~named_agency & (F.col("lines") > 0)))).alias("bills"))

    def stage(name: str, rows: Column, quotes: Column, producers: Column) -> Column:
        return F.struct(
            F.lit(name).alias("stage"), rows.alias("rows"), quotes.cast("bigint").alias("quotes"), producers.alias("producers"),
            F.when(rows == 0, "no_data").otherwise("ok").alias("status"))

    c = F.col
    return run.select(F.inline(F.array(
        stage("extract", c("rows"), c("named") + c("blank"), c("producers")),
        stage("transaction", c("lines"), c("named") + some(c("blank") + c("unknown")), c("bills")),
        stage("aggregate", c("bills"), c("lines"), c("bills")))))


def threshold_sensitivity(txn: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Each agency's bill under every candidate threshold, from one aggregation.

    The thresholds are a short parameter list expanded per agency row, not a join.
    """
    billing = B.producer_billing(txn)
    grid = F.array(*[F.lit(int(h)) for h in thresholds])
    return (
        billing.select("producerCode", "bind_ratio", "gross", F.explode(grid).alias("threshold"))
        .select(
            "threshold", "producerCode", "bind_ratio",
            B.bill_amount(F.col("bind_ratio"), F.col("gross"), F.col("threshold")).alias("total_amount"),
        )
        .withColumn("charged", F.col("total_amount") > 0)
    )


def every_month_extract(ledger: DataFrame) -> DataFrame:
    """Ledger rows keyed by the run that bills them when every month is billed.

    The run of a row is its (upper-case type, order month); its window runs from the
    first of the order month to the cycle close. Each row belongs to at most one such
    run, so no row is copied.
    """
    first = ledger["firstOrderDate"]
    rtype = F.upper(F.col("reportType"))
    return ledger.where(
        rtype.isin(*C.REPORT_TYPES)
        & first.isNotNull()
        & F.col("ingestion_yyyymmdd").between(yyyymmdd(F.trunc(first, "MM")), yyyymmdd(cycle_close_date(first)))
    ).select("*", rtype.alias("report_type"), yyyymm(first).alias("order_yyyymm"))


def every_month_billing(ledger: DataFrame, threshold=C.DEFAULT_THRESHOLD) -> DataFrame:
    """Per type, order month and agency: counters, ratio and amount owed, all months at once."""
    txn = B.transaction_report(every_month_extract(ledger), keys=RUN_KEYS)
    billing = B.producer_billing(txn, keys=RUN_KEYS)
    return billing.withColumn("total_amount", B.bill_amount(F.col("bind_ratio"), F.col("gross"), threshold))


def producer_bill_history(ledger: DataFrame, threshold=C.DEFAULT_THRESHOLD) -> DataFrame:
    """Month-by-month bills per agency and type with a running total.

    The running total is a window per (type, agency) over its months: a few dozen rows
    per window, however large the agency.
    """
    bills = every_month_billing(ledger, threshold)
    w = Window.partitionBy("report_type", "producerCode").orderBy("order_yyyymm").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return bills.select(
        "report_type", "order_yyyymm", "producerCode", "bind_ratio", "total_amount",
        cents(F.sum(money(F.col("total_amount"))).over(w)).alias("running_total"),
    )


def late_bound_quotes(txn: DataFrame, ledger: DataFrame, run: Run) -> DataFrame:
    """Quotes billed as unbound whose policy number landed only after the run's window."""
    late = (
        ledger.where(
            (F.col("ingestion_yyyymmdd") > F.lit(run.ingestion_to))
            & (F.lower(F.col("reportType")) == F.lit(run.report_type.lower()))
            & F.col("quoteID").isNotNull()
            & B.is_policy(F.col("policyNumber"))
        )
        .groupBy(F.col("quoteID").alias("_late_quote"))
        # Least day first (negated), then the greatest policy number of that day.
        .agg(F.max(F.struct((-F.col("ingestion_yyyymmdd")).alias("d"), F.col("policyNumber").alias("p"))).alias("_b"))
    )
    unbound = txn.where((F.col("waived") == "N") & (F.col("quoteId") != ""))
    return unbound.join(late, unbound["quoteId"] == late["_late_quote"], "inner").select(
        "quoteId", "producerCode", "orderedDriversForCurrReq",
        (-F.col("_b.d")).cast("int").alias("first_bound_ingestion"),
        F.col("_b.p").alias("policyNumber"),
    )


def producer_state_rollup(txn_with_lob: DataFrame) -> DataFrame:
    """Quotes, binds, drivers and chargeable gross by state, line and agency, with subtotals."""
    gross = F.sum(
        F.when(F.col("waived") == "N", B.quote_amount(F.col("orderedDriversForCurrReq"), F.col("costPerReport")))
    )
    rolled = (
        txn_with_lob.withColumn("lob", F.coalesce(F.col("lob"), F.lit("")))
        .rollup("baseState", "lob", "producerCode")
        .agg(
            F.count(F.lit(1)).alias("quotes"),
            F.count_if(F.col("waived") == "Y").alias("binds"),
            F.sum("orderedDriversForCurrReq").alias("drivers"),
            F.coalesce(cents(gross), F.lit(0.0)).alias("gross"),
            (F.lit(3) - F.grouping("baseState") - F.grouping("lob") - F.grouping("producerCode")).alias("level"),
        )
    )
    return rolled.select(
        F.col("level").cast("int").alias("level"), "baseState", "lob", "producerCode",
        F.col("quotes").cast("bigint"), F.col("binds").cast("bigint"), F.col("drivers").cast("bigint"), "gross",
    )


def expense_lines(txn: DataFrame, threshold=C.DEFAULT_THRESHOLD) -> DataFrame:
    """Lines of the agency billing spreadsheet: one per quote and one total per agency.

    Quote lines show what each quote would cost and what is billed given the agency's
    ratio; the total line carries the ratio and the amount owed.
    """
    billing = B.producer_billing(txn)
    lines = txn.join(billing.select("producerCode", "bind_ratio"), "producerCode", "left")
    amount = B.quote_amount(F.col("orderedDriversForCurrReq"), F.col("costPerReport"))
    billed = F.when(F.col("bind_ratio") >= F.lit(threshold), F.lit(0)).when(F.col("waived") == "N", amount).otherwise(F.lit(0))
    quote_lines = lines.select(
        "producerCode", F.lit("quote").alias("line_type"), "quoteId", "baseState", "quoteDate",
        "policyNumber", "waived", "orderedDriversForCurrReq", "costPerReport",
        amount.cast("double").alias("report_cost"), billed.cast("double").alias("billed"),
        F.concat(F.col("bind_ratio").cast("string"), F.lit("%")).alias("bindRatio"),
    )
    totals = billing.select(
        "producerCode", F.lit("total").alias("line_type"), F.lit(None).cast("string").alias("quoteId"),
        F.lit(None).cast("string").alias("baseState"), F.lit(None).cast("timestamp_ntz").alias("quoteDate"),
        F.lit(None).cast("string").alias("policyNumber"), F.lit(None).cast("string").alias("waived"),
        F.lit(None).cast("bigint").alias("orderedDriversForCurrReq"), F.lit(None).cast("double").alias("costPerReport"),
        F.coalesce(cents(F.col("gross")), F.lit(0.0)).alias("report_cost"),
        B.bill_amount(F.col("bind_ratio"), F.col("gross"), threshold).alias("billed"),
        F.concat(F.col("bind_ratio").cast("string"), F.lit("%")).alias("bindRatio"),
    )
    return quote_lines.unionByName(totals)


def stale_price_quotes(txn: DataFrame, rates: DataFrame) -> DataFrame:
    """Quotes of a run billed at a price other than the rate card's for their state and type.

    The ledger carries the price of each request; an older price can survive on the
    latest row. Each quote's price is compared with the card (state and type matched
    after trimming and upper-casing); ``price_gap`` is the card price minus the billed
    price and ``amount_gap`` that gap times the quote's drivers, exact to cents. Quotes
    whose state and type have no card price are listed with a null card price. The card
    holds one row per state and type, so it is broadcast after a size check.
    """
    from .intake import rate_card_keys
    from .joins import broadcast_if_small

    card = broadcast_if_small(
        rate_card_keys(rates).select(
            F.upper(F.trim(F.col("BaseState"))).alias("_state"),
            F.upper(F.trim(F.col("ReportType"))).alias("_type"),
            F.col("_rate").alias("card_price"),
        ).groupBy("_state", "_type").agg(F.max("card_price").alias("card_price"))
    )
    keyed = txn.where(F.col("quoteId") != "").select(
        "*", F.upper(F.trim(F.col("baseState"))).alias("_qs"), F.upper(F.trim(F.col("reportType"))).alias("_qt")
    )
    joined = keyed.join(card, (keyed["_qs"] == card["_state"]) & (keyed["_qt"] == card["_type"]), "left")
    gap = F.col("card_price").cast("decimal(18,4)") - money(F.col("costPerReport"))
    return joined.where(F.col("card_price").isNull() | (gap != 0)).select(
        "quoteId", "producerCode", "baseState", "reportType", "waived", "orderedDriversForCurrReq",
        F.col("costPerReport").alias("billed_price"),
        F.col("card_price").cast("double").alias("card_price"),
        gap.cast("double").alias("price_gap"),
        cents(gap * F.col("orderedDriversForCurrReq")).alias("amount_gap"),
    )
