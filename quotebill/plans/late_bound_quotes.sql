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
late AS (
  SELECT quoteID, ingestion_yyyymmdd AS d, policyNumber AS p,
    row_number() OVER (PARTITION BY quoteID ORDER BY ingestion_yyyymmdd ASC, policyNumber DESC) AS rn
  FROM quote_ledger
  WHERE ingestion_yyyymmdd > 20230331 AND lower(reportType) = 'mvr' AND quoteID IS NOT NULL
    AND policyNumber IS NOT NULL AND policyNumber <> ''
)
SELECT t.quoteId, t.producerCode, t.orderedDriversForCurrReq, CAST(l.d AS INTEGER) AS first_bound_ingestion, l.p AS policyNumber
FROM txn t JOIN late l ON t.quoteId = l.quoteID AND l.rn = 1
WHERE t.waived = 'N' AND t.quoteId <> ''
