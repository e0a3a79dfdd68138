"""The merged audit log and the expense spreadsheet against the jobs they are built from."""

import os

from pyspark.sql import functions as F

from quotebill.plans import billing_jobs, monthly_jobs

from .conftest import data_root


def test_expense_sheet_totals_match_the_aggregate_report(spark):
    root = os.path.join(data_root(), "sf0.01")
    lines = monthly_jobs.expense_report(spark, root)
    totals = {r["producerCode"]: r["billed"] for r in lines.where(F.col("line_type") == "total").collect()}
    bills = {r["producerCode"]: r["totalAmount"] for r in billing_jobs.aggregate_report(spark, root).collect()}
    assert set(totals) == set(bills)
    assert all(abs(totals[p] - bills[p]) < 1e-9 for p in bills)
    quotes = lines.where(F.col("line_type") == "quote").count()
    assert quotes == billing_jobs.transaction_report(spark, root).count()
    summed = {r["producerCode"]: r["s"] for r in lines.where(F.col("line_type") == "quote")
              .groupBy("producerCode").agg(F.sum("billed").alias("s")).collect()}
    assert all(abs(round(summed.get(p, 0.0), 2) - bills[p]) < 0.011 for p in bills)
