WITH p AS (
  SELECT run_id,
    CASE WHEN regexp_full_match(start_date, '[0-9]{8}') THEN try_strptime(start_date, '%Y%m%d')::DATE END AS s,
    CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN try_strptime(end_date, '%Y%m%d')::DATE END AS e,
    CASE WHEN upper(trim(report_type)) IN ('MVR', 'CLUE') THEN upper(trim(report_type)) END AS t,
    start_date, end_date
  FROM report_runs
), v AS (
  SELECT *, (s IS NOT NULL AND e IS NOT NULL AND t IS NOT NULL) AS valid,
    last_day(date_trunc('month', s) + INTERVAL 2 MONTH)::DATE AS close_date
  FROM p
)
SELECT run_id, t AS report_type_norm, valid,
  CASE WHEN valid THEN CAST(year(s) AS INTEGER) END AS order_year,
  CASE WHEN valid THEN CAST(month(s) AS INTEGER) END AS order_month,
  CASE WHEN valid THEN close_date END AS close_date,
  CASE WHEN valid THEN CAST(year(close_date) AS INTEGER) END AS close_year,
  CASE WHEN valid THEN CAST(month(close_date) AS INTEGER) END AS close_month,
  CASE WHEN valid THEN CAST(start_date AS INTEGER) END AS ingestion_from,
  CASE WHEN valid THEN CAST(end_date AS INTEGER) END AS ingestion_to
FROM v
