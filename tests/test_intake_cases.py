"""Validation and flattening of hand-built API calls."""

import datetime as dt

from quotebill import constants as C
from quotebill.operators import intake as I
from quotebill.schemas import REQUESTS_SCHEMA

T0 = dt.datetime(2023, 3, 12, 6, 30)

# Calls, bodies and correlation ids below are made up for the test.
CALLS = [
    ("r1", T0, "/saveChargeback", {"x-correlation-id": "c1"},
     '{"chargeback":{"quoteID":"0001","reportType":"MVR","totalDriver":2,"shallOrderflag":"TRUE","policyIssued":"False",'
     '"firstOrderDate":"1/5/2023","orderDate":"01/06/2023","orderTime":"","quoteDate":"02/30/2023","quoteTime":"10:00:00"}}'),
    ("r2", T0, "/saveChargeback", {"X-Correlation-Id": "c2"}, '{"chargeback":{"quoteID":"0002","reportType":'),
    ("r3", T0, "/getChargeback", {}, '{"quoteID": "", "reportType": "CLUE"}'),
    ("r4", T0, "/getchargeback", {}, '{"quoteID": "0001", "reportType": "MVR"}'),
    ("r5", T0, "/saveChargeback", {}, '{"chargeback":{"reportType":"MVR"}}'),
    ("r6", T0, "/saveChargeback", {}, '{"chargeback":"not an object"}'),
    ("r7", T0, "/getChargeback", {}, None),
    ("r8", T0, "/getChargeback", {}, '{"quoteID": null}'),
]


def calls(spark):
    return spark.createDataFrame(CALLS, REQUESTS_SCHEMA)


def test_validation_reasons_in_order(spark):
    got = {r["request_id"]: r["reason"] for r in I.request_validate(calls(spark)).collect()}
    assert got == {
        "r1": None, "r2": "malformed_body", "r3": None, "r4": "unknown_route", "r5": "missing_quoteID",
        "r6": "malformed_body", "r7": "malformed_body", "r8": "missing_reportType",
    }


def test_saves_with_a_repeated_key_are_valid(spark):
    # Made-up saves: one repeats a key, one sends its payload as text, one as a list, one empty.
    payloads = ['{"quoteID":"1","lob":"a","lob":"b","reportType":"MVR"}', '"{\\"quoteID\\":\\"1\\"}"', '[{"quoteID":"1"}]', "{}"]
    rows = [(str(i), T0, C.SAVE_ROUTE, {}, f'{{"{C.PAYLOAD_KEY}":{p}}}') for i, p in enumerate(payloads)]
    got = I.request_validate(spark.createDataFrame(rows, REQUESTS_SCHEMA)).orderBy("request_id").collect()
    assert [r["reason"] for r in got] == [None, "malformed_body", "malformed_body", "missing_quoteID"]


def test_envelope_keys_and_correlation(spark):
    env = {r["request_id"]: r for r in I.request_envelope(calls(spark)).collect()}
    assert env["r1"]["correlation_id"] == "c1" and env["r2"]["correlation_id"] == "r2"
    assert env["r3"]["quoteID"] == "" and env["r3"]["reportType"] == "CLUE"
    assert env["r2"]["quoteID"] is None


def test_flatten_reads_misspellings_and_text_booleans(spark):
    (r,) = I.save_flatten(calls(spark)).collect()
    assert r["totalDrivers"] == 2 and r["shallOrderFlag"] is True and r["policyIssued"] is False


def test_payload_dates(spark):
    (r,) = I.payload_date_parse(I.save_flatten(calls(spark))).collect()
    assert r["first_order_date"] == dt.date(2023, 1, 5)
    assert r["order_ts"] == dt.datetime(2023, 1, 6)
    assert r["quote_ts"] is None


def test_failed_saves_are_audited_with_unknown_type(spark):
    rows = {r["request_id"]: r for r in I.request_failure_audit(calls(spark)).collect()}
    assert set(rows) == {"r2", "r5", "r6"}
    assert rows["r2"]["PK"] == "UNKNOWN#Failure" and rows["r5"]["PK"] == "MVR#Failure"
    # 06:30 UTC on the day clocks go forward is 01:30 in New York (still standard time).
    assert rows["r5"]["SK"] == "2023-03-12 01:30:00.000000"
    assert rows["r6"]["Payload"] is None


def test_upsert_is_the_same_when_saves_are_applied_twice(spark):
    # Made-up saves of one quote: a call, its retry under a new id, and a later save.
    saves = [
        ("s1", T0, "/saveChargeback", {"x-correlation-id": "c9"}, '{"chargeback":{"quoteID":"0009","reportType":"MVR"}}'),
        ("s2", T0 + dt.timedelta(seconds=3), "/saveChargeback", {"x-correlation-id": "c9"},
         '{"chargeback":{"quoteID":"0009","reportType":"MVR"}}'),
        ("s3", T0 + dt.timedelta(days=1), "/saveChargeback", {}, '{"chargeback":{"quoteID":"0009","reportType":"MVR"}}'),
    ]
    once = spark.createDataFrame(saves, REQUESTS_SCHEMA)
    twice = spark.createDataFrame(saves + saves, REQUESTS_SCHEMA)
    a = [tuple(r) for r in I.quote_upsert(I.save_flatten(once)).collect()]
    b = [tuple(r) for r in I.quote_upsert(I.save_flatten(twice)).collect()]
    assert a == b and a[0][2] == "s3" and a[0][4] == 3 and a[0][5] == "MODIFY"
