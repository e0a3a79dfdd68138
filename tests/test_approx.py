"""Approximate summaries against exact brute-force answers within their stated error."""

import os

from quotebill.plans import ledger_jobs as J

from .conftest import data_root
from .oracle import duck


def test_distinct_quotes_estimate_within_error(spark):
    root = os.path.join(data_root(), "sf0.01")
    got = {(r[0], r[1], r[2]): r[3] for r in J.approx_quotes_per_producer_month(spark, root).collect()}
    exact = duck(root).execute(
        """SELECT coalesce(producerCode, ''), upper(reportType), year(firstOrderDate) * 100 + month(firstOrderDate),
             count(DISTINCT quoteID)
           FROM quote_ledger WHERE quoteID IS NOT NULL AND firstOrderDate IS NOT NULL GROUP BY 1, 2, 3"""
    ).fetchall()
    assert len(got) == len(exact)
    within = 0
    for p, t, m, n in exact:
        est = got[(p, t, m)]
        if abs(est - n) <= 0.05 * n:
            within += 1
        if n <= 100:
            assert abs(est - n) <= 0.05 * n
    assert within >= 0.95 * len(exact)


def test_driver_quantiles_are_actual_values_near_exact_rank(spark):
    root = os.path.join(data_root(), "sf0.01")
    rows = J.approx_driver_quantiles(spark, root).collect()
    con = duck(root)
    per_quote = con.execute(
        """WITH q AS (
             SELECT quoteID, upper(reportType) AS t, max(totalOrderedDrivers) AS d, min(firstOrderDate) AS f
             FROM quote_ledger WHERE quoteID IS NOT NULL GROUP BY 1, 2)
           SELECT t, year(f) * 100 + month(f), list(d ORDER BY d) FROM q
           WHERE d IS NOT NULL AND f IS NOT NULL GROUP BY 1, 2"""
    ).fetchall()
    exact = {(t, m): vals for t, m, vals in per_quote}
    assert len(rows) == len(exact)
    for r in rows:
        vals = exact[(r["report_type"], r["order_yyyymm"])]
        n = len(vals)
        assert r["quotes"] == n
        for p, col in ((0.25, "drivers_p25"), (0.5, "drivers_p50"), (0.75, "drivers_p75"), (0.95, "drivers_p95")):
            v = r[col]
            assert v in vals
            lo, hi = vals.index(v) + 1, n - vals[::-1].index(v)
            target = max(1, int(-(-p * n // 1)))
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_producers_bounds(spark):
    root = os.path.join(data_root(), "odd")
    got = {(r[0], r[1]): r[2] for r in J.approx_heavy_producers(spark, root).collect()}
    exact = duck(root).execute(
        """SELECT ingestion_yyyymmdd // 100, coalesce(producerCode, ''), count(*),
             sum(count(*)) OVER (PARTITION BY ingestion_yyyymmdd // 100)
           FROM quote_ledger GROUP BY 1, 2"""
    ).fetchall()
    for m, p, n, tot in exact:
        if n > 0.01 * tot:
            assert (m, p) in got and n - 0.005 * tot <= got[(m, p)] <= n
        if n <= 0.005 * tot:
            assert (m, p) not in got
