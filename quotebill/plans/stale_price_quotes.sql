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
card AS (
  SELECT upper(trim(BaseState)) AS s, upper(trim(ReportType)) AS t, max(costPerReport) AS card_price
  FROM rate_card GROUP BY 1, 2
)
SELECT x.quoteId, x.producerCode, x.baseState, x.reportType, x.waived, x.orderedDriversForCurrReq,
  x.costPerReport AS billed_price, CAST(c.card_price AS DOUBLE) AS card_price,
  CAST(CAST(c.card_price AS DECIMAL(18,4)) - CAST(x.costPerReport AS DECIMAL(18,4)) AS DOUBLE) AS price_gap,
  CAST(round_even((CAST(c.card_price AS DECIMAL(18,4)) - CAST(x.costPerReport AS DECIMAL(18,4))) * x.orderedDriversForCurrReq, 2) AS DOUBLE) AS amount_gap
FROM txn x LEFT JOIN card c ON upper(trim(x.baseState)) = c.s AND upper(trim(x.reportType)) = c.t
WHERE x.quoteId <> ''
  AND (c.card_price IS NULL OR CAST(c.card_price AS DECIMAL(18,4)) <> CAST(x.costPerReport AS DECIMAL(18,4)))
