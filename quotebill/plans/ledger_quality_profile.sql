WITH r AS (SELECT *, count(*) AS c FROM quote_ledger GROUP BY ALL)
SELECT upper(reportType) AS report_type, CAST(ingestion_yyyymmdd // 100 AS INTEGER) AS ingestion_yyyymm,
  CAST(sum(c) AS BIGINT) AS rows,
  CAST(sum(CASE WHEN quoteID IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_quote,
  CAST(sum(CASE WHEN producerCode IS NULL OR producerCode = '' THEN c ELSE 0 END) AS BIGINT) AS null_producer,
  CAST(sum(CASE WHEN firstOrderDate IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_first_order,
  CAST(sum(CASE WHEN currenttimestamp IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_timestamp,
  CAST(sum(CASE WHEN totalOrderedDrivers IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_drivers,
  CAST(sum(CASE WHEN costPerReport IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_cost,
  CAST(sum(CASE WHEN reportType <> upper(reportType) THEN c ELSE 0 END) AS BIGINT) AS lower_case_type,
  CAST(sum(c - 1) AS BIGINT) AS repeated,
  CAST(sum(CASE WHEN ingestion_yyyymmdd > CAST(strftime(last_day(date_trunc('month', firstOrderDate) + INTERVAL 2 MONTH), '%Y%m%d') AS INTEGER) THEN c ELSE 0 END) AS BIGINT) AS late
FROM r GROUP BY 1, 2
