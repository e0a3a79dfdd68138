"""JSON-valued change feed jobs against a brute-force decoding in plain Python."""

import datetime as dt
import json
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from quotebill.operators import changes as CH


def untag(v):
    (tag, x), = v.items()
    if tag == "S":
        return x
    if tag == "N":
        return Decimal(x)
    if tag == "BOOL":
        return x
    if tag == "NULL":
        return None
    if tag == "M":
        return {k: untag(y) for k, y in x.items()}
    if tag == "L":
        return [untag(y) for y in x]
    raise ValueError(tag)


def mdy_ok(text):
    if not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text or ""):
        return False
    try:
        dt.datetime.strptime(text, "%m/%d/%Y")
        return True
    except ValueError:
        return False


def expected_events(root):
    rows = pq.read_table(os.path.join(root, "item_changes.parquet")).to_pylist()
    first = {}
    for r in sorted(rows, key=lambda r: (r["arrived_at"], r["seq"])):
        first.setdefault(r["record_id"], r)
    out = {}
    for rid, r in first.items():
        if r["event_name"] == "REMOVE" or r["new_image"] is None:
            continue
        img = json.loads(r["new_image"])
        if "payload" not in img:
            continue
        p = img["payload"]
        if "M" in p:
            q = p["M"].get("chargeback", {}).get("M", {})
            if "reportType" in q and "S" in q["reportType"] and img.get("PK", {}).get("S") == "v0ProducerCode#" + q["reportType"]["S"]:
                continue
        if "M" not in p:
            continue
        if any(name not in img or tag not in img[name] for name, tag in
               (("PK", "S"), ("SK", "S"), ("ReportType", "S"), ("chargeUpdatedFlag", "BOOL"), ("CorrelationID", "S"))):
            continue
        payload = untag(p)
        cb = payload.get("chargeback")
        if cb is None or "quoteID" not in cb or "producerCode" not in cb:
            continue
        fod = cb.get("firstOrderDate", "")
        if "firstOrderDate" in cb and fod != "" and not mdy_ok(fod if isinstance(fod, str) else None):
            continue
        event = dict(payload)
        event["PK"], event["SK"] = img["PK"]["S"], img["SK"]["S"]
        event["chargeUpdatedFlag"] = img["chargeUpdatedFlag"]["BOOL"]
        cb = dict(cb)
        for field, attr in (("currentRequestCharge", "currentRequestCharge"), ("charge", "Charge"),
                            ("totalCharge", "totalCharge"), ("costPerReport", "costPerReport")):
            cb[field] = Decimal(img[attr]["N"]) if attr in img else Decimal(0)
        cb["correlationID"] = img["CorrelationID"]["S"]
        cb["reportType"] = img["ReportType"]["S"]
        event["chargeback"] = cb
        out[rid] = (r["seq"], str(cb["producerCode"]), event)
    return out


def as_decimals(obj):
    if isinstance(obj, bool) or obj is None or isinstance(obj, str):
        return obj
    if isinstance(obj, (int, float, Decimal)):
        return Decimal(str(obj))
    if isinstance(obj, list):
        return [as_decimals(x) for x in obj]
    return {k: as_decimals(v) for k, v in obj.items()}


# A number that keeps a needless fraction, such as 5.0 or 5.50.
_LONG_NUMBER = re.compile(r"[:\[,](-?[0-9]+\.[0-9]*0|-?[0-9]+\.)(?=[,}\]])")


def test_events_carry_unknown_attributes(spark):
    # An image made up for this test: attributes of no fixed list, at several depths, beside the quote and in it.
    odd = {"M": {"M": {"M": {"S": {"S": 'a}}"]}{"'}, "N": {"N": "0.12345678901234567890"}, "L": {"L": [{"M": {}}, {"L": []}, {"NULL": True}]}}}}}
    quote = {"quoteID": {"S": "q1"}, "producerCode": {"N": "7"}, "reportType": {"S": "old"}, "new \u2028 \"one\"": odd,
             "driver": {"L": [{"M": {"firstName": {"S": "Zoë\\"}, "middleName": {"S": ""}, "points": {"N": "3.0"}}}]}}
    image = {"PK": {"S": "q1"}, "SK": {"S": "s"}, "ReportType": {"S": "MVR"}, "CorrelationID": {"S": "c"}, "chargeUpdatedFlag": {"BOOL": False},
             "payload": {"M": {"chargeback": {"M": quote}, "resource": {"S": "save"}, "other": odd}}}
    rows = spark.createDataFrame(
        [(1, 1, "INSERT", dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 1), json.dumps(image))],
        "record_id bigint, seq bigint, event_name string, created_at timestamp, arrived_at timestamp, new_image string")
    got = json.loads(CH.published(CH.classified(rows)).first()["value"], parse_float=Decimal)
    want = untag(image["payload"])
    want |= {"PK": "q1", "SK": "s", "chargeUpdatedFlag": False}
    want["chargeback"] |= {"reportType": "MVR", "correlationID": "c", "currentRequestCharge": 0, "charge": 0, "totalCharge": 0, "costPerReport": 0}
    assert as_decimals(got) == as_decimals(want)
