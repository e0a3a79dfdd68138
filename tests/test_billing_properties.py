"""Properties of the billing rule on generated ledgers (hypothesis)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotebill.operators import billing as B
from quotebill.operators import runs as R

from .test_billing_cases import ledger

RUN = R.make_run("MVR", "20230101", "20230331", 50)

# Small generated ledgers: few quotes and agencies so that groups repeat, with nulls,
# equal timestamps, '' and junk policy numbers, and rows outside the run.
rows = st.lists(
    st.fixed_dictionaries(
        {
            "quoteID": st.sampled_from(["0001", "0002", "0003", "0004", None]),
            "producerCode": st.sampled_from(["0100", "0200", "", None]),
            "ingestion_yyyymmdd": st.sampled_from([20230105, 20230215, 20230331, 20230401]),
            "firstOrderDate": st.sampled_from([dt.date(2023, 1, 5), dt.date(2023, 1, 31), dt.date(2023, 2, 1), None]),
            "currenttimestamp": st.sampled_from([dt.datetime(2023, 1, 5, 9), dt.datetime(2023, 2, 1, 9), None]),
            "totalOrderedDrivers": st.sampled_from([1, 2, 5, None]),
            "costPerReport": st.sampled_from([2.25, 5.0, 7.25, None]),
            "policyNumber": st.sampled_from(["P1", "", "N/A", None]),
            "correlationId": st.sampled_from(["a", "b", None]),
            "reportType": st.sampled_from(["MVR", "mvr", "CLUE"]),
            "baseState": st.sampled_from(["TX", None]),
        }
    ),
    min_size=1,
    max_size=25,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def unfused(txn, threshold):
    ratios = B.producer_bind_ratio(B.producer_order_bind_counts(txn))
    totals = B.producer_total(B.quote_charge(B.attach_bind_ratio(txn, ratios), threshold))
    return B.attach_totals(ratios, totals).join(ratios.select("producerCode", "orderCounter", "bindCounter"), "producerCode")


@SETTINGS
@given(rows)
def test_fused_equals_unfused_and_order_does_not_matter(spark, data):
    df = ledger(spark, data)
    txn = B.transaction_report(B.monthly_extract(df, RUN))
    fused = {r["producerCode"]: (int(r["bindRatio"][:-1]), r["totalAmount"], r["orderCounter"], r["bindCounter"])
             for r in B.aggregate_report(txn, 50).collect()}
    parts = {r["producerCode"]: (r["bind_ratio"], r["totalAmount"], r["orderCounter"], r["bindCounter"])
             for r in unfused(txn, 50).collect()}
    assert fused == parts
    shuffled = ledger(spark, list(reversed(data))).repartition(3)
    again = {r["producerCode"]: (int(r["bindRatio"][:-1]), r["totalAmount"], r["orderCounter"], r["bindCounter"])
             for r in B.aggregate_report(B.transaction_report(B.monthly_extract(shuffled, RUN)), 50).collect()}
    assert again == fused
    for ratio, _, orders, binds in fused.values():
        assert 0 <= binds <= orders and 0 <= ratio <= 100


@SETTINGS
@given(rows)
def test_latest_row_equals_brute_force(spark, data):
    df = ledger(spark, data)
    got = {r["quoteID"]: r["policyNumber"] for r in
           B.latest_per_quote(B.monthly_extract(df, RUN), ["quoteID", "policyNumber", "currenttimestamp", "correlationId"])
           .collect()}
    ext = [r for r in data if r["reportType"].lower() == "mvr" and 20230101 <= r["ingestion_yyyymmdd"] <= 20230331
           and r["firstOrderDate"] is not None and r["firstOrderDate"] < dt.date(2023, 2, 1)]
    for q in {r["quoteID"] for r in ext}:
        group = [r for r in ext if r["quoteID"] == q]

        def rank(r):
            ts = r["currenttimestamp"]
            return (ts is None, ts or dt.datetime.min, r["correlationId"] is not None, r["correlationId"] or "")

        best = max(rank(r) for r in group)
        assert got[q] in {r["policyNumber"] for r in group if rank(r) == best}
    assert set(got) == {r["quoteID"] for r in ext}


@SETTINGS
@given(rows)
def test_counts_without_nulls_in_keys(spark, data):
    txn = B.transaction_report(B.monthly_extract(ledger(spark, data), RUN))
    assert txn.where(F.col("quoteId").isNull() | F.col("producerCode").isNull()).count() == 0
    assert txn.count() == txn.select("quoteId").distinct().count()
