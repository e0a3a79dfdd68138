"""Plan shape: bounds reach the scan, two shuffles for the billing, no Python in batch jobs."""

import contextlib
import io
import os

import pytest

from quotebill.plans import billing_jobs, ledger_jobs, monthly_jobs

from .conftest import data_root


def planned(df, mode="simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_billing_pushes_bounds_and_shuffles_twice(spark):
    df = billing_jobs.aggregate_report(spark, os.path.join(data_root(), "sf0.01"))
    formatted = planned(df, "formatted")
    assert "GreaterThanOrEqual(ingestion_yyyymmdd,20230101)" in formatted
    assert "LessThanOrEqual(firstOrderDate,2023-01-31)" in formatted
    read_schema = [line for line in formatted.splitlines() if line.startswith("ReadSchema")][0]
    assert "chargebackamount" not in read_schema and "lob" not in read_schema
    assert formatted.count("Exchange hashpartitioning") + formatted.count("Arguments: hashpartitioning") == 2


@pytest.mark.parametrize("job", [
    billing_jobs.transaction_report, monthly_jobs.producer_bill_history, ledger_jobs.charge_accrual,
    
])
def test_batch_jobs_run_without_python(spark, job):
    plan = planned(job(spark, os.path.join(data_root(), "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_run_statistics_read_the_ledger_once(spark):
    plan = planned(monthly_jobs.run_statistics(spark, os.path.join(data_root(), "sf0.001")))
    assert plan.count("FileScan") == 1 and "Expand" not in plan


def test_quote_lifecycles_copy_no_rows(spark):
    assert "Expand" not in planned(ledger_jobs.quote_lifecycle(spark, os.path.join(data_root(), "sf0.001")))
