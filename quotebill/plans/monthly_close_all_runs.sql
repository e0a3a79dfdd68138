WITH runs AS (
  SELECT DISTINCT upper(trim(report_type)) AS run_type, start_date, end_date,
    CAST(strptime(start_date, '%Y%m%d') AS DATE) AS s
  FROM report_runs
  WHERE upper(trim(report_type)) IN ('MVR', 'CLUE')
    AND regexp_full_match(start_date, '[0-9]{8}') AND try_strptime(start_date, '%Y%m%d') IS NOT NULL
    AND regexp_full_match(end_date, '[0-9]{8}') AND try_strptime(end_date, '%Y%m%d') IS NOT NULL
),
ext AS (
  SELECT l.*, r.run_type, r.start_date AS run_start, r.end_date AS run_end,
    CAST(year(r.s) * 100 + month(r.s) AS INTEGER) AS order_yyyymm,
    CAST(strftime(last_day(date_trunc('month', r.s) + INTERVAL 2 MONTH), '%Y%m') AS INTEGER) AS cycle_close_yyyymm
  FROM quote_ledger l JOIN runs r
    ON upper(l.reportType) = r.run_type
   AND l.firstOrderDate BETWEEN date_trunc('month', r.s) AND last_day(r.s)
   AND l.ingestion_yyyymmdd BETWEEN CAST(r.start_date AS INTEGER) AND CAST(r.end_date AS INTEGER)
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY run_type, run_start, run_end, order_yyyymm, cycle_close_yyyymm, quoteID ORDER BY (currenttimestamp IS NULL) DESC, currenttimestamp DESC NULLS LAST, correlationId DESC NULLS LAST,
      baseState DESC NULLS LAST, producerCode DESC NULLS LAST, reportType DESC NULLS LAST,
      costPerReport DESC NULLS LAST, quoteDate DESC NULLS LAST, policyNumber DESC NULLS LAST,
      policyIssueDate DESC NULLS LAST) AS rn,
    max(totalOrderedDrivers) OVER (PARTITION BY run_type, run_start, run_end, order_yyyymm, cycle_close_yyyymm, quoteID) AS mx
  FROM ext
),
txn AS (
  SELECT run_type, run_start, run_end, order_yyyymm, cycle_close_yyyymm, coalesce(producerCode, '') AS producerCode, coalesce(quoteID, '') AS quoteId,
    CAST(coalesce(costPerReport, 0) AS DOUBLE) AS costPerReport, coalesce(policyNumber, '') AS policyNumber,
    CASE WHEN policyNumber IS NOT NULL AND policyNumber <> '' THEN 'Y' ELSE 'N' END AS waived,
    CAST(CASE WHEN quoteID IS NULL THEN 0 ELSE coalesce(mx, 0) END AS BIGINT) AS orderedDriversForCurrReq
  FROM ranked WHERE rn = 1
),
bills AS (
  SELECT run_type, run_start, run_end, order_yyyymm, cycle_close_yyyymm, producerCode, CAST(count(*) AS BIGINT) AS orderCounter,
    CAST(count(*) FILTER (WHERE policyNumber <> '') AS BIGINT) AS bindCounter,
    sum(CASE WHEN waived = 'N' THEN orderedDriversForCurrReq * CAST(costPerReport AS DECIMAL(18,4)) END) AS gross
  FROM txn GROUP BY run_type, run_start, run_end, order_yyyymm, cycle_close_yyyymm, producerCode
),
rated AS (
  SELECT *, CAST(round_even(CAST(bindCounter AS DOUBLE) / orderCounter * 100, 0) AS INTEGER) AS bind_ratio
  FROM bills
),
owed AS (
  SELECT *, CASE WHEN bind_ratio >= 50 THEN 0.0 ELSE coalesce(CAST(round_even(gross, 2) AS DOUBLE), 0.0) END AS total_amount
  FROM rated
)
SELECT run_type AS report_type, run_start AS start_date, run_end AS end_date, order_yyyymm, cycle_close_yyyymm,
  producerCode, CAST(bind_ratio AS VARCHAR) || '%' AS bindRatio, total_amount AS totalAmount, orderCounter, bindCounter
FROM owed
