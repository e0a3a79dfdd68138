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
    currenttimestamp, lob
  FROM ranked WHERE rn = 1
),
counts AS (
  SELECT producerCode, CAST(count(*) AS BIGINT) AS orderCounter,
    CAST(count(*) FILTER (WHERE policyNumber <> '') AS BIGINT) AS bindCounter
  FROM txn GROUP BY producerCode
),
ratios AS (
  SELECT *, CAST(round_even(CAST(bindCounter AS DOUBLE) / orderCounter * 100, 0) AS INTEGER) AS bind_ratio
  FROM counts
),
charged AS (
  SELECT t.*, r.orderCounter, r.bindCounter, r.bind_ratio,
    CASE WHEN r.bind_ratio >= 50 THEN CAST(0 AS DECIMAL(38,4))
         WHEN t.waived = 'N' THEN t.orderedDriversForCurrReq * CAST(t.costPerReport AS DECIMAL(18,4))
         WHEN t.waived = 'Y' THEN CAST(0 AS DECIMAL(38,4)) END AS amount
  FROM txn t LEFT JOIN ratios r USING (producerCode)
),
totals AS (
  SELECT producerCode, coalesce(CAST(round_even(sum(amount), 2) AS DOUBLE), 0) AS totalAmount
  FROM charged GROUP BY producerCode
),
agg AS (
  SELECT r.producerCode, CAST(r.bind_ratio AS VARCHAR) || '%' AS bindRatio,
    CASE WHEN r.bind_ratio >= 50 THEN 0.0 ELSE coalesce(t.totalAmount, 0.0) END AS totalAmount,
    r.orderCounter, r.bindCounter
  FROM ratios r LEFT JOIN totals t USING (producerCode)
)
SELECT producerCode, bindRatio, totalAmount, orderCounter, bindCounter FROM agg
