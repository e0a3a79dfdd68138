"""Skew-safe helpers against brute force, with one key holding a third of the rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from quotebill.operators.joins import last_at_or_before
from quotebill.operators.ledger_profile import running_sum_bucketed
from quotebill.operators.ordering import number_rows, number_rows_within


def skewed_rows(n=600, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2023, 1, 1)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else f"k{rnd.randint(0, 20)}"
        ts = base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 5))
        rows.append((i, key, ts, rnd.randint(-5, 50)))
    return rows


SCHEMA = "id long, key string, ts timestamp_ntz, v long"


def test_number_rows_is_a_global_ranking(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["id"]: r["position"] for r in number_rows(df, [F.col("ts"), F.col("id")], 4).collect()}
    expected = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (r[2], r[0])))}
    assert got == expected


def test_number_rows_within_ranks_each_key(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["id"]: r["position"] for r in number_rows_within(df, ["key"], [F.col("ts"), F.col("id")], 5).collect()}
    expected = {}
    for key in {r[1] for r in rows}:
        for i, r in enumerate(sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0]))):
            expected[r[0]] = i + 1
    assert got == expected


def test_bucketed_running_sum_equals_plain_running_sum(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    out = running_sum_bucketed(df, ["key"], F.date_trunc("hour", F.col("ts")), [F.col("ts"), F.col("id")], "v", "run")
    got = {r["id"]: r["run"] for r in out.collect()}
    expected = {}
    for key in {r[1] for r in rows}:
        total = 0
        for r in sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0])):
            total += r[3]
            expected[r[0]] = total
    assert got == expected


def test_as_of_lookup_finds_latest_fact_at_or_before(spark):
    facts = [(f"f{i}", r[1], r[2], r[3]) for i, r in enumerate(skewed_rows(300, seed=11))]
    probes = [(f"p{i}", r[1], r[2]) for i, r in enumerate(skewed_rows(200, seed=12))]
    # Odd rows: a probe at exactly a fact's time, and a key with no facts at all.
    probes.append(("p-same", facts[0][1], facts[0][2]))
    probes.append(("p-none", "nobody", dt.datetime(2023, 1, 3)))
    fdf = spark.createDataFrame(facts, "fid string, key string, ts timestamp_ntz, v long").withColumn(
        "val", F.struct("fid", "v"))
    pdf = spark.createDataFrame(probes, "pid string, key string, ts timestamp_ntz")
    out = last_at_or_before(pdf, fdf, "pid", ["key"], "ts", "ts", ["fid"], "val", F.to_date, "ans")
    got = {r["pid"]: (r["ans"]["fid"] if r["ans"] else None) for r in out.collect()}
    for pid, key, ts in probes:
        cands = [f for f in facts if f[1] == key and f[2] <= ts]
        best = max(cands, key=lambda f: (f[2], f[0]))[0] if cands else None
        assert got[pid] == best, pid
