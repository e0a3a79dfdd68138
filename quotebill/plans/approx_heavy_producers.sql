WITH p AS (
  SELECT CAST(ingestion_yyyymmdd // 100 AS INTEGER) AS ingestion_yyyymm, coalesce(producerCode, '') AS producerCode,
    count(*) AS n
  FROM quote_ledger GROUP BY 1, 2
),
t AS (SELECT *, sum(n) OVER (PARTITION BY ingestion_yyyymm) AS tot FROM p)
SELECT ingestion_yyyymm, producerCode, CAST(n AS BIGINT) AS rows_est FROM t WHERE n > tot * 0.01
