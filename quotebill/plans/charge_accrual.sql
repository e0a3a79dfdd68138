WITH d AS (SELECT DISTINCT * FROM quote_ledger WHERE quoteID IS NOT NULL AND currenttimestamp IS NOT NULL),
c AS (
  SELECT *, CAST(coalesce(orderedDriversForCurrReq, 0) AS BIGINT)
    * coalesce(CAST(costPerReport AS DECIMAL(18,4)), CAST(0 AS DECIMAL(18,4))) AS ch
  FROM d
)
SELECT quoteID, producerCode, currenttimestamp, correlationId, ingestion_yyyymmdd,
  CAST(ch AS DOUBLE) AS request_charge,
  CAST(sum(ch) OVER (PARTITION BY quoteID
    ORDER BY currenttimestamp NULLS FIRST, correlationId NULLS FIRST, ingestion_yyyymmdd NULLS FIRST, producerCode NULLS FIRST, lob NULLS FIRST, baseState NULLS FIRST, chargebackamount NULLS FIRST, totalDrivers NULLS FIRST, totalOrderedDrivers NULLS FIRST, orderedDriversForCurrReq NULLS FIRST, costPerReport NULLS FIRST, firstOrderDate NULLS FIRST, closedate NULLS FIRST, startDate NULLS FIRST, reportType NULLS FIRST, orderDate NULLS FIRST, quoteDate NULLS FIRST, policyIssued NULLS FIRST, policyIssueDate NULLS FIRST, policyNumber NULLS FIRST, shallOrderFlag NULLS FIRST, totalCharge NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS quote_total,
  CAST(sum(ch) OVER (PARTITION BY coalesce(producerCode, ''), year(currenttimestamp) * 100 + month(currenttimestamp)
    ORDER BY currenttimestamp NULLS FIRST, correlationId NULLS FIRST, ingestion_yyyymmdd NULLS FIRST, quoteID NULLS FIRST, producerCode NULLS FIRST, lob NULLS FIRST, baseState NULLS FIRST, chargebackamount NULLS FIRST, totalDrivers NULLS FIRST, totalOrderedDrivers NULLS FIRST, orderedDriversForCurrReq NULLS FIRST, costPerReport NULLS FIRST, firstOrderDate NULLS FIRST, closedate NULLS FIRST, startDate NULLS FIRST, reportType NULLS FIRST, orderDate NULLS FIRST, quoteDate NULLS FIRST, policyIssued NULLS FIRST, policyIssueDate NULLS FIRST, policyNumber NULLS FIRST, shallOrderFlag NULLS FIRST, totalCharge NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS agency_month_total
FROM c
