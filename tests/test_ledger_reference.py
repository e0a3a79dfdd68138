"""Whole-ledger analytics and counter jobs against their reference SQL."""

import os

import pytest

from quotebill.plans import ledger_jobs as J
from quotebill.plans import reference_sql

from .conftest import data_root
from .oracle import assert_same, duck

JOBS = {
    "ledger_quality_profile": J.ledger_quality_profile,
    "ledger_duplicate_rows": J.ledger_duplicate_rows,
    "quote_lifecycle": J.quote_lifecycle,
    "quote_producer_moves": J.quote_producer_moves,
    "charge_accrual": J.charge_accrual,
    "composite_keys": J.composite_keys,
    "approx_heavy_producers": J.approx_heavy_producers,
    "approx_quotes_per_producer_month": J.approx_quotes_per_producer_month,
    "counters_reconciliation": J.counters_reconciliation,
    "bind_ratio_lookup": J.bind_ratio_lookup,
    "audit_timestamp": J.audit_timestamp,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, name, folder):
    root = os.path.join(data_root(), folder)
    assert_same(JOBS[name](spark, root), duck(root), reference_sql(name))
