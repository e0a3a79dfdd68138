"""Writers: round trips, reruns replacing their own partitions, empty runs clearing them."""

import datetime as dt
import os

from pyspark.sql import functions as F

from quotebill.operators import billing as B
from quotebill.operators import runs as R
from quotebill.plans.monthly_jobs import AGGREGATE_FULL_SCHEMA, close_month
from quotebill.schemas import AGGREGATE_REPORT_SCHEMA, LEDGER_COLUMNS
from quotebill.sources import extract_csv as X
from quotebill.sources import report_parquet as P
from quotebill.sources.audit_log import read_audit_log, write_audit_batch
from quotebill.sources.tables import read_table

from .conftest import data_root
from .test_billing_cases import SMALL, ledger


def test_csv_round_trip_keeps_text_nulls_and_types(spark, scratch):
    root = os.path.join(data_root(), "odd")
    run = R.make_run("MVR", "20230101")
    ext = B.monthly_extract(read_table(spark, root, "quote_ledger"), run)
    n = X.write_extract_csv(ext, scratch, run.report_type, run.close_yyyymm)
    assert n == ext.count()
    path = X.extract_csv_path(scratch, run.report_type, run.close_yyyymm)
    typed = X.read_extract_csv(spark, path, typed=True)
    expected = ext.select(*[F.col(c).alias(c.lower()) for c in LEDGER_COLUMNS])
    assert typed.exceptAll(expected).count() == 0 and expected.exceptAll(typed).count() == 0
    text = X.read_extract_csv(spark, path, typed=False)
    assert all(t == "string" for _, t in text.dtypes)
    first = text.where(F.col("quoteid").isNotNull()).select("quoteid").first()[0]
    assert first.startswith("0")


def test_report_partition_rerun_replaces_and_empty_clears(spark, scratch):
    df = spark.createDataFrame([("0100", "33%", 1.0)], AGGREGATE_REPORT_SCHEMA)
    P.write_report_partition(df, scratch, "aggregate", "MVR", 202303)
    P.write_report_partition(df.union(df), scratch, "aggregate", "MVR", 202303)
    P.write_report_partition(df, scratch, "aggregate", "CLUE", 202303)
    read = P.read_report_partition(spark, scratch, "aggregate", "MVR", 202303, AGGREGATE_REPORT_SCHEMA)
    assert read.count() == 2
    P.write_report_partition(df.limit(0), scratch, "aggregate", "MVR", 202303)
    assert P.read_report_partition(spark, scratch, "aggregate", "MVR", 202303, AGGREGATE_REPORT_SCHEMA).count() == 0
    assert P.read_report_partition(spark, scratch, "aggregate", "CLUE", 202303, AGGREGATE_REPORT_SCHEMA).count() == 1
    missing = P.read_report_partition(spark, scratch, "aggregate", "MVR", 209901, AGGREGATE_REPORT_SCHEMA)
    assert missing.count() == 0 and missing.schema == AGGREGATE_REPORT_SCHEMA


def test_monthly_close_rerun_and_empty_run(spark, scratch):
    small = ledger(spark, SMALL)
    run = R.make_run("MVR", "20230101", "20230331")
    first, status = close_month(spark, small, run, scratch)
    rows = sorted(map(tuple, first.collect()))
    again, _ = close_month(spark, small, run, scratch)
    assert sorted(map(tuple, again.collect())) == rows and status["aggregate"] == "ok"
    empty, status = close_month(spark, small.limit(0), run, scratch)
    assert empty.count() == 0 and set(status.values()) == {"no_data"}
    assert P.read_report_partition(spark, scratch, "transaction", "MVR", 202303, AGGREGATE_FULL_SCHEMA).count() == 0


def test_audit_batches_rewrite_without_adding_rows(spark, scratch):
    rows = spark.createDataFrame(
        [("change:1", "0001", "2023-01-01 10:00:00.000000", dt.datetime(2023, 1, 1, 15), "Success")],
        "source_id string, PK string, SK string, sk_utc timestamp_ntz, Status string",
    )
    write_audit_batch(rows, scratch, "b1")
    write_audit_batch(rows, scratch, "b1")
    write_audit_batch(rows, scratch, "b2")
    log = read_audit_log(spark, scratch)
    assert log.count() == 1 and log.first()["Payload"] is None


def test_all_runs_rerun_clears_runs_that_lost_their_rows(spark, scratch):
    from quotebill.plans.monthly_jobs import close_all_runs

    runs = spark.createDataFrame(
        [(1, "MVR", "20230101", "20230331", None), (2, "mvr", "20230101", "20230331", None),
         (3, "MVR", "20230230", "20230331", None)],
        "run_id long, report_type string, start_date string, end_date string, requested_at timestamp_ntz",
    )
    small = ledger(spark, SMALL)
    first = sorted(map(tuple, close_all_runs(spark, small, runs, scratch).collect()))
    assert len(first) == 4 and {r[0] for r in first} == {"MVR"}
    assert spark.read.parquet(os.path.join(scratch, "rejected_runs")).count() == 1
    assert close_all_runs(spark, small.limit(0), runs, scratch).count() == 0
    assert spark.read.parquet(os.path.join(scratch, "transaction")).count() == 0
    again = sorted(map(tuple, close_all_runs(spark, small, runs, scratch).collect()))
    assert again == first
