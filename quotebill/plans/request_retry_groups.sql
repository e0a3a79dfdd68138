WITH g AS (
  SELECT resource, map_extract_value(headers, 'x-correlation-id') AS correlation_id, body, request_id, received_at
  FROM quote_requests
),
r AS (
  SELECT *, count(*) OVER w AS calls, min(received_at) OVER w AS first_at, max(received_at) OVER w AS last_at,
    row_number() OVER (PARTITION BY resource, correlation_id, body ORDER BY received_at, request_id) AS rn
  FROM g WINDOW w AS (PARTITION BY resource, correlation_id, body)
)
SELECT request_id AS first_request_id, resource, correlation_id, CAST(calls AS BIGINT) AS calls, first_at, last_at
FROM r WHERE rn = 1 AND calls > 1
