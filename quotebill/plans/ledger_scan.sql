SELECT quoteID, producerCode, reportType, currenttimestamp, firstOrderDate, totalOrderedDrivers,
  costPerReport, policyNumber, correlationId, ingestion_yyyymmdd
FROM quote_ledger
WHERE lower(reportType) = 'mvr' AND ingestion_yyyymmdd BETWEEN 20230101 AND 20230331
