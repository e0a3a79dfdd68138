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
bills AS (
  SELECT producerCode, CAST(count(*) AS BIGINT) AS o, CAST(count(*) FILTER (WHERE policyNumber <> '') AS BIGINT) AS b,
    sum(CASE WHEN waived = 'N' THEN orderedDriversForCurrReq * CAST(costPerReport AS DECIMAL(18,4)) END) AS gross
  FROM txn GROUP BY producerCode
),
rated AS (SELECT *, CAST(round_even(CAST(b AS DOUBLE) / o * 100, 0) AS INTEGER) AS bind_ratio FROM bills),
grid AS (SELECT CAST(h AS INTEGER) AS threshold FROM range(0, 101, 10) t(h)),
owed AS (
  SELECT g.threshold, r.producerCode, r.bind_ratio,
    CASE WHEN r.bind_ratio >= g.threshold THEN 0.0 ELSE coalesce(CAST(round_even(r.gross, 2) AS DOUBLE), 0.0) END AS total_amount
  FROM rated r, grid g
)
SELECT threshold, producerCode, bind_ratio, total_amount, total_amount > 0 AS charged FROM owed
