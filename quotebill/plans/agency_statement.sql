WITH ext AS (
  SELECT * FROM quote_ledger
  WHERE lower(reportType) = 'mvr'
    AND ingestion_yyyymmdd BETWEEN 20230101 AND 20230331
    AND firstOrderDate BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY quoteID ORDER BY (currenttimestamp IS NULL) DESC, currenttimestamp DESC NULLS LAST, correlationId DESC NULLS LAST,
      baseState DESC NULLS LAST, producerCode DESC NULLS LAST, reportType DESC NULLS LAST,
      costPerReport DESC NULLS LAST, quoteDate DESC NULLS LAST, policyNumber DESC NULLS LAST,
      policyIssueDate DESC NULLS LAST) AS rn,
    max(totalOrderedDrivers) OVER (PARTITION BY quoteID) AS mx
  FROM ext
),
txn AS (
  SELECT coalesce(baseState, '') AS baseState, coalesce(producerCode, '') AS producerCode,
    coalesce(reportType, '') AS reportType, coalesce(quoteID, '') AS quoteId,
    CAST(coalesce(costPerReport, 0) AS DOUBLE) AS costPerReport, quoteDate,
    coalesce(policyNumber, '') AS policyNumber, policyIssueDate,
    CASE WHEN policyNumber IS NOT NULL AND policyNumber <> '' THEN 'Y' ELSE 'N' END AS waived,
    CAST(CASE WHEN quoteID IS NULL THEN 0 ELSE coalesce(mx, 0) END AS BIGINT) AS orderedDriversForCurrReq,
    quoteID IS NULL AS nameless
  FROM ranked WHERE rn = 1
),
costs AS (SELECT *, orderedDriversForCurrReq * CAST(costPerReport AS DECIMAL(18,4)) AS cost FROM txn),
agencies AS (
  SELECT producerCode, CAST(round_even(CAST(count(*) FILTER (WHERE waived = 'Y') AS DOUBLE) / count(*) * 100, 0) AS INTEGER) AS ratio,
    CAST(sum(orderedDriversForCurrReq) AS BIGINT) AS drivers, CAST(round_even(sum(cost), 2) AS DOUBLE) AS report_cost,
    CAST(round_even(coalesce(sum(cost) FILTER (WHERE waived = 'N'), 0), 2) AS DOUBLE) AS gross, count(*) AS quotes
  FROM costs GROUP BY producerCode
)
SELECT producerCode, row_number() OVER (PARTITION BY producerCode ORDER BY nameless DESC, quoteId) AS line_no, 'quote' AS kind, quoteId, baseState,
  quoteDate, policyNumber, orderedDriversForCurrReq AS drivers, costPerReport, CAST(cost AS DOUBLE) AS report_cost,
  CASE WHEN waived = 'Y' THEN 'bound' WHEN ratio >= 50 THEN 'ratio' ELSE 'none' END AS waiver,
  CASE WHEN waived = 'N' AND ratio < 50 THEN CAST(cost AS DOUBLE) ELSE 0.0 END AS amount, ratio AS bind_ratio
FROM costs JOIN (SELECT producerCode, ratio FROM agencies) USING (producerCode)
UNION ALL
SELECT producerCode, quotes + 1, 'total', NULL, NULL, NULL, NULL, drivers, NULL, report_cost, NULL, CASE WHEN ratio >= 50 THEN 0.0 ELSE gross END, ratio
FROM agencies
