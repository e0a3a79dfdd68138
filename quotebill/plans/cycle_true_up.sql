WITH opened AS (
  SELECT *, upper(reportType) AS report_type, CAST(year(firstOrderDate) * 100 + month(firstOrderDate) AS INTEGER) AS order_yyyymm,
    CAST(last_day(date_trunc('month', firstOrderDate) + INTERVAL 2 MONTH) AS DATE) AS close_date
  FROM quote_ledger
  WHERE upper(reportType) IN ('MVR', 'CLUE') AND firstOrderDate IS NOT NULL AND ingestion_yyyymmdd >= CAST(strftime(date_trunc('month', firstOrderDate), '%Y%m%d') AS INTEGER)
),
ext AS (
  SELECT *, 'restated' AS bill FROM opened
  UNION ALL
  SELECT *, 'billed' AS bill FROM opened WHERE ingestion_yyyymmdd <= CAST(strftime(close_date, '%Y%m%d') AS INTEGER)
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY report_type, order_yyyymm, bill, quoteID ORDER BY (currenttimestamp IS NULL) DESC, currenttimestamp DESC NULLS LAST, correlationId DESC NULLS LAST,
      baseState DESC NULLS LAST, producerCode DESC NULLS LAST, reportType DESC NULLS LAST,
      costPerReport DESC NULLS LAST, quoteDate DESC NULLS LAST, policyNumber DESC NULLS LAST,
      policyIssueDate DESC NULLS LAST) AS rn,
    max(totalOrderedDrivers) OVER (PARTITION BY report_type, order_yyyymm, bill, quoteID) AS mx
  FROM ext
),
txn AS (
  SELECT report_type, order_yyyymm, bill, coalesce(producerCode, '') AS producerCode,
    policyNumber IS NOT NULL AND policyNumber <> '' AS bound,
    (CASE WHEN quoteID IS NULL THEN 0 ELSE coalesce(mx, 0) END) * CAST(coalesce(costPerReport, 0) AS DECIMAL(18,4)) AS cost
  FROM ranked WHERE rn = 1
),
bills AS (
  SELECT report_type, order_yyyymm, bill, producerCode, CAST(count(*) AS BIGINT) AS orders, CAST(count(*) FILTER (WHERE bound) AS BIGINT) AS binds,
    coalesce(sum(cost) FILTER (WHERE NOT bound), 0) AS gross,
    CAST(round_even(CAST(binds AS DOUBLE) / orders * 100, 0) AS INTEGER) AS ratio
  FROM txn GROUP BY report_type, order_yyyymm, bill, producerCode
),
owed AS (SELECT *, CASE WHEN ratio >= 50 THEN 0.0 ELSE CAST(round_even(gross, 2) AS DOUBLE) END AS amount FROM bills)
SELECT report_type, order_yyyymm, producerCode,
  max(ratio) FILTER (WHERE bill = 'billed') AS billed_ratio, max(ratio) FILTER (WHERE bill = 'restated') AS restated_ratio,
  coalesce(max(amount) FILTER (WHERE bill = 'billed'), 0.0) AS billed_amount,
  coalesce(max(amount) FILTER (WHERE bill = 'restated'), 0.0) AS restated_amount,
  round(coalesce(max(amount) FILTER (WHERE bill = 'restated'), 0.0) - coalesce(max(amount) FILTER (WHERE bill = 'billed'), 0.0), 2) AS adjustment
FROM owed GROUP BY report_type, order_yyyymm, producerCode
