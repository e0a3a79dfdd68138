WITH ext AS (
  SELECT * FROM quote_ledger
  WHERE lower(reportType) = 'mvr'
    AND ingestion_yyyymmdd BETWEEN 20230101 AND 20230331
    AND firstOrderDate BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
)
SELECT 'MVR' AS report_type, 202303 AS cycle_close_yyyymm, CAST(count(*) AS BIGINT) AS rows_written FROM ext
