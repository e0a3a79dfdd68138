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
),
saves AS (
  SELECT request_id, quoteID, reportType, received_at, json_extract_string(pj, '$.producerCode') AS pc,
    json_extract_string(pj, '$.policyNumber') AS pn
  FROM val WHERE reason IS NULL AND resource = '{SAVE_ROUTE}'
),
gets AS (SELECT request_id, quoteID, reportType, received_at FROM val WHERE reason IS NULL AND resource = '{GET_ROUTE}'),
m AS (
  SELECT g.request_id, s.request_id AS sid, s.received_at AS sat, s.pc, s.pn,
    row_number() OVER (PARTITION BY g.request_id ORDER BY s.received_at DESC, s.request_id DESC) AS rn
  FROM gets g JOIN saves s ON g.quoteID = s.quoteID AND g.reportType = s.reportType AND s.received_at <= g.received_at
)
SELECT g.request_id, g.quoteID, g.reportType, m.sid IS NOT NULL AS found, m.pc AS producerCode, m.pn AS policyNumber,
  m.sid AS saved_request_id, m.sat AS saved_at
FROM gets g LEFT JOIN m ON g.request_id = m.request_id AND m.rn = 1
