SELECT quoteID, correlationId,
  'v0ProducerCode#' || reportType AS counter_pk,
  'OrderMonth#' || CAST(month(firstOrderDate) AS VARCHAR) || '#OrderYear#' || CAST(year(firstOrderDate) AS VARCHAR)
    || '#ProducerCode#' || producerCode AS counter_sk,
  reportType || '#Failure' AS failure_pk,
  lower(reportType) AS type_label,
  strftime(last_day(date_trunc('month', firstOrderDate) + INTERVAL 2 MONTH), '%Y%m') AS cycle_label
FROM quote_ledger
WHERE firstOrderDate IS NOT NULL AND reportType IS NOT NULL AND producerCode IS NOT NULL
