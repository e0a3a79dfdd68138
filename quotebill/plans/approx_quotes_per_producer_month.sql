SELECT coalesce(producerCode, '') AS producerCode, upper(reportType) AS report_type,
  CAST(year(firstOrderDate) * 100 + month(firstOrderDate) AS INTEGER) AS order_yyyymm,
  CAST(count(DISTINCT quoteID) AS BIGINT) AS quotes_est
FROM quote_ledger
WHERE quoteID IS NOT NULL AND firstOrderDate IS NOT NULL
GROUP BY 1, 2, 3
