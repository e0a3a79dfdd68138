WITH d AS (SELECT DISTINCT * FROM quote_ledger WHERE quoteID IS NOT NULL),
g AS (
  SELECT quoteID, upper(reportType) AS report_type, CAST(count(*) AS BIGINT) AS updates,
    min(firstOrderDate) AS first_order_date, min(currenttimestamp) AS first_seen, max(currenttimestamp) AS last_seen,
    min(CASE WHEN policyNumber IS NOT NULL AND policyNumber <> '' THEN currenttimestamp END) AS bound_at,
    CAST(count(DISTINCT producerCode) AS BIGINT) AS producers
  FROM d GROUP BY quoteID, upper(reportType)
)
SELECT quoteID, report_type, updates, first_order_date, first_seen, last_seen, bound_at,
  CAST(date_diff('day', first_order_date, CAST(bound_at AS DATE)) AS INTEGER) AS days_to_bind, producers
FROM g
