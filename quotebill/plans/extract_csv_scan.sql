WITH ext AS (
  SELECT * FROM quote_ledger
  WHERE lower(reportType) = 'mvr'
    AND ingestion_yyyymmdd BETWEEN 20230101 AND 20230331
    AND firstOrderDate BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
)
SELECT quoteID AS quoteid, producerCode AS producercode, firstOrderDate AS firstorderdate,
  currenttimestamp, totalOrderedDrivers AS totalordereddrivers, costPerReport AS costperreport,
  policyNumber AS policynumber, ingestion_yyyymmdd
FROM ext
