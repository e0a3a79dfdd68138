"""Column functions on small hand-built inputs, odd values included."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quotebill.functions import dates as D
from quotebill.functions import numbers as N
from quotebill.functions import tagged as TG


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,want", [
    ("5.0", "5"), ("5.50", "5.5"), ("007", "7"), ("-0.0", "0"), ("4.75", "4.75"), ("0.1000", "0.1"),
    ("-12.340", "-12.34"), ("junk", None), (None, None),
])
def test_number_text_is_shortest_form(spark, text, want):
    assert one(spark, TG.number_text, text) == want


@pytest.mark.parametrize("text,want", [("2", 2), ("2.0", 2), (" 3 ", 3), ("2.5", None), ("", None), ("x", None)])
def test_lenient_int(spark, text, want):
    assert one(spark, N.lenient_int, text) == want


@pytest.mark.parametrize("text,want", [("5.25", 5.25), (" 7 ", 7.0), ("", None), ("abc", None), ("1e2", 100.0)])
def test_lenient_double(spark, text, want):
    assert one(spark, N.lenient_double, text) == want


@pytest.mark.parametrize("text,want", [
    ("01/05/2023", dt.date(2023, 1, 5)), ("1/5/2023", dt.date(2023, 1, 5)), ("02/30/2023", None),
    ("2023-01-05", None), ("1/5/23", None), ("", None), (None, None), ("2/29/2024", dt.date(2024, 2, 29)),
])
def test_month_day_year_dates(spark, text, want):
    assert one(spark, D.parse_mdy, text) == want


@pytest.mark.parametrize("text,want", [("20230131", dt.date(2023, 1, 31)), ("20230230", None), ("2023013", None),
                                       ("2023-01-31", None), ("", None)])
def test_yyyymmdd(spark, text, want):
    assert one(spark, D.parse_yyyymmdd, text) == want


def test_date_and_time_combine(spark):
    df = spark.createDataFrame(
        [(dt.date(2023, 1, 5), "10:11:12"), (dt.date(2023, 1, 5), ""), (dt.date(2023, 1, 5), None),
         (dt.date(2023, 1, 5), "25:00:00"), (dt.date(2023, 1, 5), "9:00"), (None, "10:00:00")],
        "d date, t string",
    )
    got = [r[0] for r in df.select(D.combine_date_time(F.col("d"), F.col("t"))).collect()]
    assert got == [dt.datetime(2023, 1, 5, 10, 11, 12), dt.datetime(2023, 1, 5), dt.datetime(2023, 1, 5),
                   None, None, None]


def test_percent_text_round_trip(spark):
    df = spark.createDataFrame([(33,), (0,), (None,)], "r int")
    got = df.select(N.percent_text(F.col("r")).alias("t")).select("t", N.percent_value(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [("33%", 33), ("0%", 0), (None, None)]


def test_tagged_render_escapes_and_drops_absent(spark):
    # A made-up tagged payload with characters that JSON must escape.
    img = ('{"PK":{"S":"q\\"1"},"payload":{"M":{"chargeback":{"M":{"quoteID":{"S":"a\\\\b"},'
           '"tracker":{"N":"3.10"},"policyIssued":{"BOOL":false},"lob":{"NULL":true},'
           '"driver":{"L":[{"M":{"firstName":{"S":"Zo\\u00eb"},"violation":{"L":[]}}}]}}}}}}')
    df = spark.createDataFrame([(img,)], "new_image string").select("new_image", TG.read_members(F.col("new_image")).alias("_img"))
    out = df.select(TG.plain_json(F.get_json_object("new_image", "$.payload")).alias("j"), F.col("_img.PK.S").alias("pk")).first()
    assert out["pk"] == 'q"1'
    assert json.loads(out["j"]) == {"chargeback": {"quoteID": "a\\b", "tracker": 3.1, "policyIssued": False, "lob": None,
                                                   "driver": [{"firstName": "Zoë", "violation": []}]}}
    assert '"tracker":3.1' in out["j"]
