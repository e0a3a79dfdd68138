SELECT quoteID, producerCode, reportType, firstOrderDate, currenttimestamp, correlationId, ingestion_yyyymmdd
FROM quote_ledger
WHERE ingestion_yyyymmdd BETWEEN 20230101 AND 20230331
  AND firstOrderDate BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
