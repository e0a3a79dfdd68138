WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY arrived_at, seq) AS rn FROM item_changes
  ) WHERE rn = 1
),
k AS (SELECT *, CASE WHEN json_valid(new_image) THEN new_image END AS im FROM f),
kept AS (
  SELECT * FROM k
  WHERE event_name <> 'REMOVE' AND new_image IS NOT NULL AND json_extract(im, '$.payload') IS NOT NULL
    AND NOT coalesce(json_extract_string(im, '$.PK.S') = 'v0ProducerCode#' || json_extract_string(im, '$.payload.M.{PAYLOAD_KEY}.M.reportType.S'), false)
),
cls AS (
  SELECT *,
    CASE WHEN json_extract(im, '$.payload.M') IS NULL THEN 'payload_not_map'
         WHEN json_extract_string(im, '$.PK.S') IS NULL THEN 'missing_PK'
         WHEN json_extract_string(im, '$.SK.S') IS NULL THEN 'missing_SK'
         WHEN json_extract_string(im, '$.ReportType.S') IS NULL THEN 'missing_ReportType'
         WHEN json_extract(im, '$.chargeUpdatedFlag.BOOL') IS NULL THEN 'missing_chargeUpdatedFlag'
         WHEN json_extract_string(im, '$.CorrelationID.S') IS NULL THEN 'missing_CorrelationID'
         WHEN json_extract(im, '$.payload.M.{PAYLOAD_KEY}.M.quoteID') IS NULL THEN 'missing_quoteID'
         WHEN json_extract(im, '$.payload.M.{PAYLOAD_KEY}.M.producerCode') IS NULL THEN 'missing_producerCode'
         WHEN json_extract(im, '$.payload.M.{PAYLOAD_KEY}.M.firstOrderDate') IS NOT NULL
              AND coalesce(json_extract_string(im, '$.payload.M.{PAYLOAD_KEY}.M.firstOrderDate.S'), 'x') <> ''
              AND CASE WHEN regexp_full_match(json_extract_string(im, '$.payload.M.{PAYLOAD_KEY}.M.firstOrderDate.S'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(json_extract_string(im, '$.payload.M.{PAYLOAD_KEY}.M.firstOrderDate.S'), '%m/%d/%Y') AS DATE) END IS NULL THEN 'bad_firstOrderDate'
    END AS reason
  FROM kept
),
pub AS (
  SELECT record_id, seq, event_name, created_at, arrived_at,
    coalesce(json_extract_string(im, '$.payload.M.{PAYLOAD_KEY}.M.producerCode.S'), json_extract_string(im, '$.payload.M.{PAYLOAD_KEY}.M.producerCode.N')) AS key,
    json_extract_string(im, '$.payload.M.{PAYLOAD_KEY}.M.quoteID.S') AS quoteID, json_extract_string(im, '$.ReportType.S') AS reportType,
    json_extract_string(im, '$.PK.S') AS PK, json_extract_string(im, '$.CorrelationID.S') AS CorrelationID,
    json_extract_string(im, '$.payload.M.{PAYLOAD_KEY}.M.policyNumber.S') AS policyNumber, CASE WHEN regexp_full_match(json_extract_string(im, '$.payload.M.{PAYLOAD_KEY}.M.firstOrderDate.S'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(json_extract_string(im, '$.payload.M.{PAYLOAD_KEY}.M.firstOrderDate.S'), '%m/%d/%Y') AS DATE) END AS firstOrderDate
  FROM cls WHERE reason IS NULL
),
dl AS (SELECT 'change' AS source, created_at AS event_at, reason FROM cls WHERE reason IS NOT NULL),
j0 AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS vb FROM quote_requests),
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
rej AS (SELECT 'request' AS source, received_at AS event_at, reason FROM val WHERE reason IS NOT NULL),
u AS (SELECT * FROM dl UNION ALL SELECT * FROM rej)
SELECT source, CAST(event_at AS DATE) AS day, reason, CAST(count(*) AS BIGINT) AS failures, min(event_at) AS first_at, max(event_at) AS last_at
FROM u GROUP BY 1, 2, 3
