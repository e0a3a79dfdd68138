WITH j0 AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS vb FROM quote_requests),
j AS (SELECT *, CASE WHEN json_type(vb) = 'OBJECT' THEN vb END AS jb FROM j0),
p AS (
  SELECT *, CASE WHEN json_type(json_extract(jb, '$.{PAYLOAD_KEY}')) = 'OBJECT'
    THEN CAST(json_extract(jb, '$.{PAYLOAD_KEY}') AS VARCHAR) END AS pj
  FROM j
),
env AS (
  SELECT request_id, resource, 'APIGateway' AS source, body, received_at, headers, jb, pj,
    coalesce(map_extract_value(headers, 'x-correlation-id'), request_id) AS correlation_id,
    CASE WHEN resource = '{GET_ROUTE}' THEN json_extract_string(jb, '$.quoteID') ELSE json_extract_string(pj, '$.quoteID') END AS quoteID,
    CASE WHEN resource = '{GET_ROUTE}' THEN json_extract_string(jb, '$.reportType') ELSE json_extract_string(pj, '$.reportType') END AS reportType,
    CASE WHEN resource = '{GET_ROUTE}' THEN json_keys(jb) ELSE json_keys(pj) END AS tkeys
  FROM p
),
val AS (
  SELECT *,
    CASE WHEN resource IS NULL OR resource NOT IN ('{SAVE_ROUTE}', '{GET_ROUTE}') THEN 'unknown_route'
         WHEN jb IS NULL THEN 'malformed_body'
         WHEN resource = '{SAVE_ROUTE}' AND pj IS NULL THEN 'malformed_body'
         WHEN NOT list_contains(tkeys, 'quoteID') THEN 'missing_quoteID'
         WHEN NOT list_contains(tkeys, 'reportType') THEN 'missing_reportType' END AS reason
  FROM env
)
SELECT CAST(received_at AS DATE) AS day, resource, CAST(count(*) AS BIGINT) AS calls,
  CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS valid,
  CAST(count(*) - count(DISTINCT (resource, map_extract_value(headers, 'x-correlation-id'), body)) AS BIGINT) AS retries,
  CAST(count(DISTINCT quoteID) AS BIGINT) AS quotes
FROM val GROUP BY 1, 2
