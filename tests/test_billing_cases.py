"""Hand-computed billing cases on small ledgers built by the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotebill.operators import billing as B
from quotebill.operators import monthly as M
from quotebill.operators import runs as R
from quotebill.functions.numbers import bind_ratio
from quotebill.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA


def ledger(spark, rows):
    """Ledger rows from dicts; columns not given are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in LEDGER_COLUMNS) for r in rows], LEDGER_SCHEMA)


def row(quote, producer, ingest, first, ts, drivers, cost, policy, cid=None, rtype="MVR"):
    return {
        "quoteID": quote, "producerCode": producer, "ingestion_yyyymmdd": ingest,
        "firstOrderDate": dt.date.fromisoformat(first), "currenttimestamp": ts and dt.datetime.fromisoformat(ts),
        "totalOrderedDrivers": drivers, "costPerReport": cost, "policyNumber": policy,
        "correlationId": cid or f"{quote}-{ingest}", "reportType": rtype,
    }


SMALL = [
    row("0001", "0100", 20230105, "2023-01-05", "2023-01-05 09:00:00", 3, 4.00, None),
    row("0001", "0100", 20230210, "2023-01-05", "2023-02-10 09:00:00", 2, 5.00, ""),
    row("0002", "0100", 20230106, "2023-01-06", "2023-01-06 09:00:00", 1, 5.00, None),
    row("0002", "0100", 20230331, "2023-01-06", "2023-03-31 09:00:00", 1, 5.00, "P2"),
    row("0003", "0100", 20230131, "2023-01-31", "2023-01-31 09:00:00", 2, 7.25, None),
    row("0003", "0100", 20230401, "2023-01-31", "2023-04-01 09:00:00", 2, 7.25, "P3"),
    row("0004", "0200", 20230110, "2023-01-10", "2023-01-10 09:00:00", 2, 5.00, "P4"),
    row("0005", "0200", 20230111, "2023-01-11", "2023-01-11 09:00:00", 4, 5.00, None),
    row("0006", "0200", 20230201, "2023-02-01", "2023-02-01 09:00:00", 9, 5.00, None),
    row("0007", "0300", 20230112, "2023-01-12", "2023-01-12 09:00:00", 1, 6.00, "P7"),
    row("0007", "0300", 20230113, "2023-01-12", None, 2, 6.00, None),
    row("0008", "0300", 20230114, "2023-01-14", "2023-01-14 09:00:00", None, None, None),
    row(None, None, 20230115, "2023-01-15", "2023-01-15 09:00:00", 5, 5.00, None),
]
RUN = R.make_run("MVR", "20230101", "20230331", 50)


def test_small_ledger_bills(spark):
    ext = B.monthly_extract(ledger(spark, SMALL), RUN)
    assert ext.count() == 11
    txn = B.transaction_report(ext)
    assert txn.count() == 8
    got = {r["producerCode"]: (r["bindRatio"], r["totalAmount"], r["orderCounter"], r["bindCounter"])
           for r in B.aggregate_report(txn, 50).collect()}
    assert got == {
        "": ("0%", 0.0, 1, 0),
        "0100": ("33%", 29.5, 3, 1),
        "0200": ("50%", 0.0, 2, 1),
        "0300": ("0%", 12.0, 2, 0),
    }


def test_latest_row_rules(spark):
    txn = {r["quoteId"]: r for r in B.transaction_report(B.monthly_extract(ledger(spark, SMALL), RUN)).collect()}
    assert txn["0001"]["orderedDriversForCurrReq"] == 3 and txn["0001"]["costPerReport"] == 5.0
    assert txn["0007"]["policyNumber"] == "" and txn["0007"]["waived"] == "N"
    assert txn["0008"]["costPerReport"] == 0.0 and txn["0008"]["orderedDriversForCurrReq"] == 0
    assert txn[""]["orderedDriversForCurrReq"] == 0


def test_equal_timestamps_go_to_greatest_correlation_id(spark):
    rows = [
        row("0009", "0400", 20230105, "2023-01-05", "2023-01-05 09:00:00", 1, 5.0, "PA", cid="a"),
        row("0009", "0400", 20230105, "2023-01-05", "2023-01-05 09:00:00", 1, 5.0, None, cid="b"),
        row("0009", "0400", 20230105, "2023-01-05", "2023-01-05 09:00:00", 1, 5.0, "PN", cid=None),
    ]
    (r,) = B.transaction_report(B.monthly_extract(ledger(spark, rows), RUN)).collect()
    assert r["waived"] == "N"


def test_repeated_rows_change_nothing(spark):
    once = B.aggregate_report(B.transaction_report(B.monthly_extract(ledger(spark, SMALL), RUN))).collect()
    twice = B.aggregate_report(B.transaction_report(B.monthly_extract(ledger(spark, SMALL + SMALL), RUN))).collect()
    assert sorted(map(tuple, once)) == sorted(map(tuple, twice))


@pytest.mark.parametrize("binds,quotes,ratio", [(1, 3, 33), (1, 8, 12), (3, 8, 38), (23, 40, 57), (49, 100, 49), (99, 200, 50)])
def test_ratio_rounds_half_to_even_after_division(spark, binds, quotes, ratio):
    df = spark.createDataFrame([(binds, quotes)], "b long, o long")
    assert df.select(bind_ratio(F.col("b"), F.col("o"))).first()[0] == ratio


def test_money_is_exact_and_rounded_once(spark):
    # Three quotes at 0.335 each: exact sum 1.005 rounds half-even to 1.00 (doubles give 1.0050000000000001).
    rows = [row(f"00{i}", "0500", 20230105, "2023-01-05", "2023-01-05 09:00:00", 1, 0.335, None) for i in range(3)]
    (r,) = B.aggregate_report(B.transaction_report(B.monthly_extract(ledger(spark, rows), RUN))).collect()
    assert r["totalAmount"] == 1.0


def test_raising_threshold_never_lowers_a_bill(spark):
    txn = B.transaction_report(B.monthly_extract(ledger(spark, SMALL), RUN))
    previous = None
    for h in range(0, 101, 5):
        bills = {r["producerCode"]: r["totalAmount"] for r in B.aggregate_report(txn, h).collect()}
        if previous:
            assert all(bills[p] >= previous[p] for p in bills)
        previous = bills


def test_cycle_arithmetic():
    assert R.make_run("MVR", "20230115").close_date == dt.date(2023, 3, 31)
    assert R.make_run("clue", "20231201").close_date == dt.date(2024, 2, 29)
    assert R.make_run("MVR", "20220401").close_yyyymm == 202206
    for bad in (("XYZ", "20230101"), ("MVR", "20230230"), ("MVR", "2023-01-01"), ("MVR", "")):
        with pytest.raises(ValueError):
            R.make_run(*bad)


def test_billing_cycle_rejects_bad_runs(spark):
    runs = spark.createDataFrame(
        [(1, " mvr ", "20231201", "20240229", None), (2, "MVR", "20230230", "20230331", None),
         (3, "ABC", "20230101", "20230331", None), (4, "CLUE", "", "20230331", None)],
        "run_id long, report_type string, start_date string, end_date string, requested_at timestamp_ntz",
    )
    got = {r["run_id"]: r for r in R.billing_cycle(runs).collect()}
    assert got[1]["valid"] and got[1]["close_date"] == dt.date(2024, 2, 29) and got[1]["report_type_norm"] == "MVR"
    assert not any(got[i]["valid"] for i in (2, 3, 4))
    assert got[2]["close_date"] is None


def test_run_statistics_of_nameless_quotes_and_agencies(spark):
    def stages(rows):
        return [tuple(r) for r in M.run_statistics(ledger(spark, rows)).collect()]

    day = ("2023-01-05", "2023-01-05 09:00:00", 1, 4.0, None)
    rows = [
        row("1", "0100", 20230105, *day), row("1", "0200", 20230105, "2023-01-05", "2023-01-06 09:00:00", 1, 4.0, None),
        row(None, None, 20230105, *day), row("", "", 20230105, *day), row("", "", 20230105, *day),
    ]
    assert stages(rows) == [("extract", 5, 2, 3, "ok"), ("transaction", 3, 2, 2, "ok"), ("aggregate", 2, 3, 2, "ok")]
    assert stages([]) == [(stage, 0, 0, 0, "no_data") for stage in ("extract", "transaction", "aggregate")]
