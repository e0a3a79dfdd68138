WITH ext AS (
  SELECT * FROM quote_ledger
  WHERE lower(reportType) = 'mvr'
    AND ingestion_yyyymmdd BETWEEN 20230101 AND 20230331
    AND firstOrderDate BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY quoteID ORDER BY (currenttimestamp IS NULL) DESC, currenttimestamp DESC NULLS LAST, correlationId DESC NULLS LAST,
      producerCode DESC NULLS LAST, baseState DESC NULLS LAST, reportType DESC NULLS LAST,
      currenttimestamp DESC NULLS LAST, correlationId DESC NULLS LAST, costPerReport DESC NULLS LAST,
      policyNumber DESC NULLS LAST, quoteDate DESC NULLS LAST, policyIssueDate DESC NULLS LAST) AS rn
    FROM ext) WHERE rn = 1
),
mx AS (SELECT quoteID, max(totalOrderedDrivers) AS d FROM ext GROUP BY quoteID)
SELECT l.quoteID, l.producerCode, l.currenttimestamp, m.d AS orderedDriversForCurrReq FROM latest l LEFT JOIN mx m ON l.quoteID IS NOT DISTINCT FROM m.quoteID
