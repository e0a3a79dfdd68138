"""Hand-made cases of price corrections, unbilled quotes and quote histories."""

import datetime as dt
from decimal import Decimal

import pytest

from quotebill.operators import cycles as CY
from quotebill.operators import quote_history as H
from quotebill.schemas import PRICE_HISTORY_SCHEMA

from .test_billing_cases import ledger, row

DAY = dt.date.fromisoformat


def prices(spark, *rows):
    """Prices from (state, type, valid from, price or None, day recorded)."""
    return spark.createDataFrame(
        [(s, t, DAY(valid), cost and Decimal(cost), dt.datetime.fromisoformat(seen)) for s, t, valid, cost, seen in rows], PRICE_HISTORY_SCHEMA)


def test_quotes_are_corrected_to_the_price_of_their_first_order(spark):
    def quote(name, first, cost, policy=None, state="oh", **more):
        return row(name, "0100", 20230120, first, "2023-01-20 09:00:00", 2, cost, policy) | {"baseState": state} | more

    book = ledger(spark, [
        quote("before", "2023-01-09", 4.0),
        quote("on", "2023-01-10", 4.0),
        quote("bound", "2023-01-12", 4.0, "P1"),
        quote("gap", "2023-01-20", 4.0),
        quote("elsewhere", "2023-01-12", 4.0, state="TX"),
        quote("late", "2023-01-12", 9.0, ingestion_yyyymmdd=20230401),
    ])
    card = prices(
        spark, ("OH", "MVR", "2022-01-01", "4.0000", "2022-01-01"), ("OH", "MVR", "2023-01-10", "7.0000", "2023-01-01"),
        ("OH", "MVR", "2023-01-10", "5.0000", "2023-02-01"), ("OH", "MVR", "2023-01-20", None, "2023-01-20"))
    quotes = CY.quotes_at_right_price(book, card)
    assert {r["quoteId"]: (r["right_price"], r["repriced"]) for r in quotes.collect()} == {
        "before": (4.0, False), "on": (5.0, True), "bound": (5.0, True), "gap": (4.0, False), "elsewhere": (4.0, False)}
    assert [tuple(r) for r in CY.price_corrections(quotes).collect()] == [("MVR", 202301, "0100", 32.0, 34.0, 2.0, 2)]
    assert [tuple(r)[3:] for r in CY.price_corrections(quotes, threshold=20).collect()] == [(0.0, 0.0, 0.0, 2)]


def test_without_prices_or_quotes_nothing_is_corrected(spark):
    book = ledger(spark, [row("1", "0100", 20230105, "2023-01-05", "2023-01-05 09:00:00", 1, 4.0, None)])
    assert [tuple(r)[3:] for r in CY.price_corrections(CY.quotes_at_right_price(book, prices(spark))).collect()] == [(4.0, 4.0, 0.0, 0)]
    assert CY.price_corrections(CY.quotes_at_right_price(ledger(spark, []), prices(spark))).collect() == []


def test_unbilled_quotes_have_the_first_reason_that_applies(spark):
    def quote(name, ingest=20230105, cost=4.0, drivers=1, policy=None, **more):
        return row(name, "0100", ingest, "2023-01-05", f"{ingest // 10000}-01-05 09:00:00", drivers, cost, policy) | more

    rows = [
        quote("billed"), quote("none ordered", cost=0.0, drivers=0), quote("bound", cost=0.0, policy="P1"),
        quote("type", reportType="credit"), quote("undated", firstOrderDate=None), quote("late", 20230401), quote("early", 20221231),
        quote("free", cost=None, drivers=3),
        # The price that came after the close was never billed.
        quote("priced late", cost=0.0), quote("priced late", 20240105),
        # Its second order month charges for it.
        quote("second month", cost=0.0), quote("second month", 20230210, firstOrderDate=DAY("2023-02-01")),
    ]
    expected = {"type": "type", "undated": "no_order_date", "late": "late", "early": "late", "free": "no_price", "priced late": "no_price"}
    for book in (ledger(spark, rows), ledger(spark, rows + rows)):
        assert {r["quoteID"]: r["reason"] for r in CY.unbilled_quotes(book).collect()} == expected
    assert CY.unbilled_quotes(ledger(spark, [])).collect() == []


def told(ingest, hour, producer="0100", policy=None, cid="a", quote="1"):
    return row(quote, producer, ingest, "2023-01-01", f"2023-01-02 {hour:02}:00:00", 1, 4.0, policy, cid)


DAYS = {
    20230102: [told(20230102, 1), told(20230102, 1), told(20230102, 5), told(20230102, 7, policy="P1"), told(20230102, 1, quote=None)],
    # A late row splits the first period, and one with a greater id replaces what was known of hour 5.
    20230103: [told(20230103, 3, "0200"), told(20230103, 5, "0300", cid="b")],
    20230104: [told(20230104, 4, "0200"), told(20230104, 6, "0300", policy="")],
}
PERIODS = [(1, 3, "0100", "", 1), (3, 5, "0200", "", 2), (5, 7, "0300", "", 2), (7, None, "0100", "P1", 1)]


@pytest.mark.parametrize("batches", [
    [[20230102, 20230103, 20230104]],
    [[20230102], [20230103], [20230104]],
    [[20230104], [20230102, 20230104], [20230103], [20230102, 20230103]],
])
def test_history_is_the_same_for_any_order_of_days_and_replays(spark, scratch, batches):
    for days in batches:
        book = ledger(spark, [r for day in days for r in DAYS[day]])
        stored = H.add_days(H.moments(book), f"{scratch}/moments")
        aside = H.add_days(H.unplaced_rows(book), f"{scratch}/aside")
    found = H.quote_periods(stored).orderBy("valid_from").collect()
    assert [(r.valid_from.hour, r.valid_to and r.valid_to.hour, r.producerCode, r.policyNumber, r.updates) for r in found] == PERIODS
    assert stored.count() == 7
    assert aside.count() == 1
