WITH ext AS (
  SELECT *, upper(reportType) AS report_type,
    CAST(year(firstOrderDate) * 100 + month(firstOrderDate) AS INTEGER) AS order_yyyymm
  FROM quote_ledger
  WHERE upper(reportType) IN ('MVR', 'CLUE') AND firstOrderDate IS NOT NULL
    AND ingestion_yyyymmdd BETWEEN CAST(strftime(date_trunc('month', firstOrderDate), '%Y%m%d') AS INTEGER)
      AND CAST(strftime(last_day(date_trunc('month', firstOrderDate) + INTERVAL 2 MONTH), '%Y%m%d') AS INTEGER)
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY report_type, order_yyyymm, quoteID ORDER BY (currenttimestamp IS NULL) DESC, currenttimestamp DESC NULLS LAST, correlationId DESC NULLS LAST,
      baseState DESC NULLS LAST, producerCode DESC NULLS LAST, reportType DESC NULLS LAST,
      costPerReport DESC NULLS LAST, quoteDate DESC NULLS LAST, policyNumber DESC NULLS LAST,
      policyIssueDate DESC NULLS LAST) AS rn,
    max(totalOrderedDrivers) OVER (PARTITION BY report_type, order_yyyymm, quoteID) AS mx
  FROM ext
),
txn AS (
  SELECT report_type, order_yyyymm, coalesce(producerCode, '') AS producerCode, coalesce(quoteID, '') AS quoteId,
    CAST(coalesce(costPerReport, 0) AS DOUBLE) AS costPerReport, coalesce(policyNumber, '') AS policyNumber,
    CASE WHEN policyNumber IS NOT NULL AND policyNumber <> '' THEN 'Y' ELSE 'N' END AS waived,
    CAST(CASE WHEN quoteID IS NULL THEN 0 ELSE coalesce(mx, 0) END AS BIGINT) AS orderedDriversForCurrReq
  FROM ranked WHERE rn = 1
),
bills AS (
  SELECT report_type, order_yyyymm, producerCode, CAST(count(*) AS BIGINT) AS orderCounter,
    CAST(count(*) FILTER (WHERE policyNumber <> '') AS BIGINT) AS bindCounter,
    sum(CASE WHEN waived = 'N' THEN orderedDriversForCurrReq * CAST(costPerReport AS DECIMAL(18,4)) END) AS gross
  FROM txn GROUP BY report_type, order_yyyymm, producerCode
),
rated AS (
  SELECT *, CAST(round_even(CAST(bindCounter AS DOUBLE) / orderCounter * 100, 0) AS INTEGER) AS bind_ratio
  FROM bills
),
owed AS (
  SELECT *, CASE WHEN bind_ratio >= 50 THEN 0.0 ELSE coalesce(CAST(round_even(gross, 2) AS DOUBLE), 0.0) END AS total_amount
  FROM rated
)
SELECT report_type, order_yyyymm, producerCode, bind_ratio, total_amount,
  CAST(round_even(sum(CAST(total_amount AS DECIMAL(18,4))) OVER (
    PARTITION BY report_type, producerCode ORDER BY order_yyyymm
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS running_total
FROM owed
