SELECT quoteID, correlationId, reportType, ingestion_yyyymmdd, CAST(c AS BIGINT) AS copies
FROM (SELECT *, count(*) AS c FROM quote_ledger GROUP BY ALL) WHERE c > 1
