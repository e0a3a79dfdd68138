"""Text survives exports and events as it is. All values are made up for the tests."""

import json

from pyspark.sql import functions as F

from quotebill.functions.dates import combine_date_time
from quotebill.functions.tagged import json_string, number_text
from quotebill.operators.intake import request_validate
from quotebill import constants as C
from quotebill.schemas import LEDGER_SCHEMA
from quotebill.sources.extract_csv import extract_csv_path, read_extract_csv, write_extract_csv

ODD = [" ", "  a ", "line\nbreak", 'say "x"', "back\\slash", "a\\", "", None, "a,b", "\u2028"]


def test_csv_keeps_text(spark, scratch):
    fields = [F.lit(None).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA if f.name not in ("policyNumber", "quoteID")]
    rows = spark.createDataFrame([(str(i), v) for i, v in enumerate(ODD)], "quoteID string, policyNumber string")
    write_extract_csv(rows.select("*", *fields).select(*LEDGER_SCHEMA.names), scratch, "MVR", 202303)
    back = read_extract_csv(spark, extract_csv_path(scratch, "MVR", 202303))
    assert {int(r.quoteid): r.policynumber for r in back.collect()} == dict(enumerate(ODD))


def test_json_text_and_numbers(spark):
    texts = spark.createDataFrame([(v,) for v in ODD if v is not None], "v string").select("v", json_string(F.col("v")).alias("j"))
    assert all(json.loads(r.j) == r.v for r in texts.collect())
    numbers = {"0.12345678901234567890": "0.1234567890123456789", "5.50": "5.5", "007": "7", "-0.0": "0", "1E2": "100", "10": "10", "x": None}
    rows = spark.createDataFrame([(k,) for k in numbers], "n string").select("n", number_text(F.col("n")).alias("t"))
    assert {r.n: r.t for r in rows.collect()} == numbers


def test_second_sixty_is_no_time(spark):
    row = spark.range(1).select(combine_date_time(F.lit("2023-01-01").cast("date"), F.lit("10:15:60")).alias("t"))
    assert row.first().t is None


def test_payload_given_as_text_is_malformed(spark):
    payload = {"quoteID": "1", "reportType": "MVR"}
    bodies = [json.dumps({C.PAYLOAD_KEY: payload}), json.dumps({C.PAYLOAD_KEY: json.dumps(payload)})]
    calls = spark.createDataFrame([(str(i), C.SAVE_ROUTE, {}, b) for i, b in enumerate(bodies)],
                                  "request_id string, resource string, headers map<string,string>, body string")
    calls = calls.withColumn("received_at", F.expr("TIMESTAMP_NTZ '2023-01-01 00:00:00'"))
    assert {r.request_id: r.reason for r in request_validate(calls).collect()} == {"0": None, "1": "malformed_body"}
