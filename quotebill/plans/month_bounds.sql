WITH p AS (
  SELECT run_id, CASE WHEN regexp_full_match(start_date, '[0-9]{8}') THEN try_strptime(start_date, '%Y%m%d')::DATE END AS s
  FROM report_runs
)
SELECT run_id, date_trunc('month', s)::DATE AS month_first, last_day(s) AS month_last FROM p WHERE s IS NOT NULL
