WITH r AS (
  SELECT quoteID, upper(reportType) AS reportType, currenttimestamp, correlationId, producerCode
  FROM quote_ledger
  WHERE quoteID IS NOT NULL AND currenttimestamp IS NOT NULL AND producerCode IS NOT NULL AND producerCode <> ''
),
l AS (
  SELECT *, lag(producerCode) OVER (PARTITION BY quoteID, reportType
    ORDER BY currenttimestamp, correlationId NULLS FIRST, producerCode) AS prev
  FROM r
)
SELECT quoteID, reportType, currenttimestamp AS moved_at, prev AS from_producer, producerCode AS to_producer
FROM l WHERE prev IS NOT NULL AND prev <> producerCode
