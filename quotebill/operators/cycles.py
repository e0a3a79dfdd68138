"""Billing cycles over time: what open ones would cost, and what closed ones should have.

A cycle is a report type and an order month. It opens on the first day of the month and closes
on the last day of the second month after it; what lands later is not billed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .. import constants as C
from ..functions.dates import cycle_close_date, yyyymm, yyyymmdd
from ..functions.numbers import bind_ratio, cents, money
from . import billing as B
from .monthly import RUN_KEYS
from .runs import _add_months, make_run


def _by_cycle(ledger: DataFrame) -> DataFrame:
    """Ledger rows of the billed types that landed since their cycle opened, with its keys."""
    first = F.col("firstOrderDate")
    kind = F.upper(F.col("reportType"))
    opened = F.col("ingestion_yyyymmdd") >= yyyymmdd(F.trunc(first, "MM"))
    return ledger.where(kind.isin(*C.REPORT_TYPES) & first.isNotNull() & opened).select(
        "*", kind.alias("report_type"), yyyymm(first).alias("order_yyyymm"))


def cycle_true_up(ledger: DataFrame, threshold=C.DEFAULT_THRESHOLD) -> DataFrame:
    """Every cycle's bill at its close, the bill by all that the ledger knows now, and the difference.

    One aggregation keeps two states of each quote, as of the close and as of now. A quote that
    changed its agency after the close counts for the old one in the first bill and for the new
    one in the second. An agency that is missing from a bill has a null ratio and owes 0 there.
    """
    in_time = F.col("ingestion_yyyymmdd") <= yyyymmdd(cycle_close_date(F.col("firstOrderDate")))
    states = _by_cycle(ledger).groupBy(*RUN_KEYS, "quoteID").agg(B.state(known=in_time).alias("billed"), B.state().alias("restated"))
    bill = lambda name: F.struct(F.lit(name).alias("bill"), f"{name}._latest", f"{name}._drivers")
    both = states.select(*RUN_KEYS, "quoteID", F.inline(F.array(bill("billed"), bill("restated")))).where("_latest is not null")
    keys = [*RUN_KEYS, "bill"]
    bills = B.producer_billing(B.report_rows(both, keys), keys)
    amount = B.bill_amount(F.col("bind_ratio"), F.col("gross"), threshold)
    of = lambda name, value: F.max(F.when(F.col("bill") == name, value))
    return bills.groupBy(*RUN_KEYS, "producerCode").agg(
        of("billed", F.col("bind_ratio")).alias("billed_ratio"),
        of("restated", F.col("bind_ratio")).alias("restated_ratio"),
        F.coalesce(of("billed", amount), F.lit(0.0)).alias("billed_amount"),
        F.coalesce(of("restated", amount), F.lit(0.0)).alias("restated_amount"),
    ).withColumn("adjustment", cents(money(F.col("restated_amount")) - money(F.col("billed_amount"))))


def binds_needed(binds: Column, orders: Column, threshold: int) -> Column:
    """The fewest further bound quotes with which the ratio, rounded as on the bill, reaches the threshold.

    Rounding can lift a ratio by half a percent. The count follows from that, and its neighbours
    are tried with the billing rule itself, which decides ties and inexact quotients.
    """
    near = F.ceil((F.lit(threshold) - 0.5) * orders / 100).cast("bigint") - binds
    tried = F.transform(F.sequence(F.lit(-1), F.lit(2)), lambda step: F.least(F.greatest(near + step, F.lit(0)), orders - binds))
    return F.array_min(F.filter(tried, lambda n: bind_ratio(binds + n, orders) >= threshold))


def open_cycle_watch(ledger: DataFrame, day: str, threshold: int = C.DEFAULT_THRESHOLD) -> DataFrame:
    """What each agency would owe if the cycles open on ``day`` (yyyyMMdd) closed then, and how many more
    policies would waive it. Rows that landed after the day don't count. Its bounds are literals,
    so the scan reads three order months at most."""
    today = make_run(C.REPORT_TYPES[0], day).start
    earliest = _add_months(today, -2)
    known = ledger.where(
        F.col("ingestion_yyyymmdd").between(F.lit(int(earliest.strftime("%Y%m%d"))), F.lit(int(day)))
        & F.col("firstOrderDate").between(F.lit(earliest), F.last_day(F.lit(today))))
    rows = _by_cycle(known).withColumn("close_date", cycle_close_date(F.col("firstOrderDate"))).where(F.col("close_date") >= F.lit(today))
    keys = [*RUN_KEYS, "close_date"]
    bills = B.producer_billing(B.transaction_report(rows, keys), keys)
    return bills.select(
        *RUN_KEYS, "producerCode", "close_date", "orderCounter", "bindCounter", "bind_ratio",
        B.bill_amount(F.col("bind_ratio"), F.col("gross"), threshold).alias("amount_if_closed"),
        binds_needed(F.col("bindCounter"), F.col("orderCounter"), threshold).alias("binds_needed"))


def agency_statement(txn: DataFrame, threshold=C.DEFAULT_THRESHOLD, keep: Sequence[str] = ()) -> DataFrame:
    """The statement of each agency: a line per quote of a run's transaction report, then a total line.

    ``keep`` names further columns of ``txn`` that quote lines carry, such as what orders them. An agency's
    quote amounts, summed exactly and rounded once, make its total.
    """
    billing = B.producer_billing(txn)
    cost = B.quote_amount(F.col("orderedDriversForCurrReq"), F.col("costPerReport"))
    waiver = F.when(F.col("waived") == "Y", "bound").when(F.col("bind_ratio") >= F.lit(threshold), "ratio").otherwise("none")
    quotes = txn.join(billing.select("producerCode", "bind_ratio"), "producerCode").select(
        "producerCode", F.lit("quote").alias("kind"), "quoteId", "baseState", "quoteDate", "policyNumber",
        F.col("orderedDriversForCurrReq").alias("drivers"), "costPerReport", cost.cast("double").alias("report_cost"),
        waiver.alias("waiver"), F.when(waiver == "none", cost).otherwise(0).cast("double").alias("amount"), "bind_ratio", *keep)
    totals = txn.groupBy("producerCode").agg(F.sum("orderedDriversForCurrReq").alias("drivers"), cents(F.sum(cost)).alias("report_cost")).join(
        billing, "producerCode").select(
        "producerCode", F.lit("total").alias("kind"), "drivers", "report_cost",
        B.bill_amount(F.col("bind_ratio"), F.col("gross"), threshold).alias("amount"), "bind_ratio")
    return quotes.unionByName(totals, allowMissingColumns=True)


def price_periods(prices: DataFrame) -> DataFrame:
    """``prices`` as periods: each price holds from ``validFrom`` until ``validTo``, the day of its state and
    type's next one (null: to this day). Of prices for one day the one recorded last holds."""
    card = ["BaseState", "ReportType"]
    last = F.max(F.struct("recordedAt", "costPerReport"))["costPerReport"].alias("price")
    following = F.lead("validFrom").over(Window.partitionBy(*card).orderBy("validFrom"))
    return prices.groupBy(*card, "validFrom").agg(last).withColumn("validTo", following)


def quotes_at_right_price(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """The billed quotes of every closed cycle with the price they were billed at and the right one,
    which held on the day their reports were first ordered. Where no price held, the billed one is right."""
    in_time = F.col("ingestion_yyyymmdd") <= yyyymmdd(cycle_close_date(F.col("firstOrderDate")))
    states = _by_cycle(ledger).where(in_time).groupBy(*RUN_KEYS, "quoteID").agg(
        B.state().alias("state"), F.min("firstOrderDate").alias("order_day")).select(*RUN_KEYS, "quoteID", "order_day", "state.*")
    quotes = B.report_rows(states, [*RUN_KEYS, "order_day"]).drop("reportType")
    held = price_periods(prices).withColumnsRenamed({"BaseState": "price_state", "ReportType": "price_type"})
    on_order = (
        (F.upper("baseState") == F.col("price_state")) & (F.col("report_type") == F.col("price_type"))
        & (F.col("order_day") >= F.col("validFrom")) & (F.col("validTo").isNull() | (F.col("order_day") < F.col("validTo"))))
    billed = money(F.col("costPerReport"))
    return quotes.join(held, on_order, "left").select(
        *RUN_KEYS, "producerCode", "quoteId", "baseState", "order_day", "policyNumber", "waived", "orderedDriversForCurrReq",
        "costPerReport", F.coalesce("price", billed).cast("double").alias("right_price"),
        F.coalesce(F.col("price") != billed, F.lit(False)).alias("repriced"))


def price_corrections(quotes: DataFrame, threshold=C.DEFAULT_THRESHOLD) -> DataFrame:
    """Credit or extra charge of each agency and cycle, given ``quotes_at_right_price``.

    Prices don't change which quotes are bound, so both bills share one ratio and one aggregation.
    """
    gross = lambda price: F.sum(F.when(F.col("waived") == "N", B.quote_amount(F.col("orderedDriversForCurrReq"), F.col(price))))
    bills = quotes.groupBy(*RUN_KEYS, "producerCode").agg(
        bind_ratio(F.count_if(F.col("policyNumber") != ""), F.count("*")).alias("ratio"),
        gross("costPerReport").alias("billed"), gross("right_price").alias("right"), F.count_if("repriced").alias("repriced_quotes"))
    owed = bills.select("*", *[B.bill_amount(F.col("ratio"), F.col(g), threshold).alias(f"{g}_amount") for g in ("billed", "right")])
    return owed.select(
        *RUN_KEYS, "producerCode", "billed_amount", "right_amount",
        cents(money(F.col("right_amount")) - money(F.col("billed_amount"))).alias("correction"), "repriced_quotes")


def unbilled_quotes(ledger: DataFrame) -> DataFrame:
    """Unbound quotes with ordered reports that no cycle charges for, and the first reason that applies.

    ``type``: such reports are never billed; ``no_order_date``: no row tells the order month; ``late``: all rows
    landed outside their cycle; ``no_price``: every cycle that has the quote bills it at a price of 0.
    A waiver by an agency's bind ratio is no reason. Rows without a quote id are left out.
    """
    first = F.col("firstOrderDate")
    in_cycle = F.col("ingestion_yyyymmdd").between(yyyymmdd(F.trunc(first, "MM")), yyyymmdd(cycle_close_date(first)))
    months = ledger.where("quoteID is not null").groupBy(
        "quoteID", F.upper("reportType").alias("report_type"), F.trunc(first, "MM").alias("month")
    ).agg(B.state().alias("now"), B.state(known=in_cycle).alias("billed"))
    quotes = months.groupBy("quoteID", "report_type").agg(
        F.max("now._latest")["row"].alias("latest"), F.max("now._drivers").cast("bigint").alias("drivers"),
        F.count("month").alias("dated"), F.count("billed._latest").alias("cycles"),
        F.count_if(F.col("billed._latest.row.costPerReport") != 0).alias("priced"))
    reason = (
        F.when(~F.col("report_type").isin(*C.REPORT_TYPES), "type").when(F.col("dated") == 0, "no_order_date")
        .when(F.col("cycles") == 0, "late").when(F.col("priced") == 0, "no_price"))
    return quotes.where(~B.is_policy(F.col("latest.policyNumber")) & (F.col("drivers") > 0)).select(
        "quoteID", "report_type", F.coalesce("latest.producerCode", F.lit("")).alias("producerCode"), "drivers", reason.alias("reason")
    ).where("reason is not null")
