"""Outputs keep what earlier runs wrote; running again adds nothing. All rows are made up for the tests."""

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from quotebill import constants as C
from quotebill.functions.numbers import bind_ratio
from quotebill.operators import cycles, item_store
from quotebill.schemas import CHANGES_SCHEMA
from quotebill.sources.insert_only import insert_new
from quotebill.sources.tables import read_table
from quotebill.streaming.counters import run_bind_counters
from pyspark.sql import functions as F

T0 = dt.datetime(2023, 1, 10)


def change(id, event, quote, seq=None, at=T0, producer="0100", policy="", sk="MVR", first="1/5/2023"):
    fields = {"quoteID": {"S": quote}, "policyNumber": {"S": policy}, "firstOrderDate": {"S": first}, "totalOrderedDrivers": {"N": "2"}}
    fields |= {"producerCode": {"S": producer}} if producer is not None else {"producerCode": {"NULL": True}}
    image = {"PK": {"S": quote}, "SK": {"S": sk}, "ReportType": {"S": sk}, "CorrelationID": {"S": f"c{id}"}, "chargeUpdatedFlag": {"BOOL": True},
             "costPerReport": {"N": "5.5"}, "payload": {"M": {C.PAYLOAD_KEY: {"M": fields}}}}
    keys = {"PK": {"S": quote}, "SK": {"S": sk}}
    return {"record_id": id, "seq": seq or id, "created_at": at, "arrived_at": at, "event_name": event,
            "keys": json.dumps(keys), "new_image": None if event == "REMOVE" else json.dumps(image)}


def changes(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in CHANGES_SCHEMA.fields) for r in rows], CHANGES_SCHEMA)


def test_two_inputs_are_both_kept(spark, scratch):
    rows = lambda ids: spark.createDataFrame([(i, f"v{i}") for i in ids], "id bigint, v string")
    path = os.path.join(scratch, "table")
    assert insert_new(rows([1, 2, 2]), path, "id").count() == 2
    assert sorted(r.id for r in insert_new(rows([2, 3]), path, "id").collect()) == [1, 2, 3]
    assert insert_new(rows([]), path, "id").count() == 3


def save(id, at, quote="q", kind="MVR", **more):
    body = {C.PAYLOAD_KEY: {"quoteID": quote, "reportType": kind, "baseState": "TX"} | more}
    return (id, T0 + dt.timedelta(minutes=at), C.SAVE_ROUTE, {}, json.dumps(body))


def get(id, at, quote="q", kind="MVR"):
    return (id, T0 + dt.timedelta(minutes=at), C.GET_ROUTE, {}, json.dumps({"quoteID": quote, "reportType": kind}))


def test_items_are_restored_to_a_moment(spark):
    later = lambda h: T0 + dt.timedelta(hours=h)
    rows = [change(1, "INSERT", "q1"), change(2, "REMOVE", "q1", at=later(1)), change(3, "INSERT", "q1", at=later(2)), change(4, "INSERT", "q2", at=later(1))]
    rows += [rows[0], change(5, "MODIFY", "q2", at=later(3)) | {"new_image": None}, change(6, "INSERT", "q3") | {"keys": "{}"}]
    usable, aside = item_store.usable_changes(changes(spark, rows))
    at = lambda until: {r.PK: (r.record_id, r.changes) for r in item_store.restore_items(usable, until).collect()}
    assert at(None) == {"q1": (3, 3), "q2": (4, 1)} and at(T0) == {"q1": (1, 1)} and at(later(1)) == {"q2": (4, 1)}
    assert {r.record_id: r.reason for r in aside.collect()} == {5: "missing_image", 6: "missing_PK"}


def test_binds_needed_is_the_least_number(spark):
    pairs = spark.range(1, 401).select(F.col("id").alias("orders"), F.explode(F.sequence(F.lit(0), F.col("id"))).alias("binds"))
    for threshold in (0, 1, 33, 50, 67, 100):
        need = cycles.binds_needed(F.col("binds"), F.col("orders"), threshold)
        reached = lambda n: bind_ratio(F.col("binds") + n, F.col("orders")) >= threshold
        wrong = pairs.withColumn("need", need).where(
            F.col("need").isNull() | ~reached(F.col("need")) | ((F.col("need") > 0) & reached(F.col("need") - 1)) | (F.col("need") > F.col("orders") - F.col("binds")))
        assert wrong.isEmpty(), threshold


def test_an_unknown_agency_is_counted_across_batches(spark, scratch):
    source = tempfile.mkdtemp(dir=scratch)
    for id in (1, 2):
        table = changes(spark, [change(id, "INSERT", f"q{id}", producer=None)]).toArrow()
        pq.write_table(table, os.path.join(source, f"{id}.parquet"))
    run_bind_counters(spark, source, os.path.join(scratch, "out"), max_files_per_trigger=1)
    stored = spark.read.parquet(os.path.join(scratch, "out", "counters"))
    assert stored.agg(F.max("OrderCounter")).first()[0] == 2
