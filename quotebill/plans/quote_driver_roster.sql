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
  SELECT request_id, quoteID, json_extract(pj, '$.driver[*]') AS ds
  FROM val WHERE reason IS NULL AND resource = '{SAVE_ROUTE}' AND json_type(json_extract(pj, '$.driver')) = 'ARRAY'
),
d AS (SELECT request_id, quoteID, unnest(ds) AS dj, unnest(generate_series(1, len(ds))) AS driver_pos FROM saves),
d2 AS (SELECT *, CASE WHEN json_type(json_extract(dj, '$.violation')) = 'ARRAY' THEN json_extract(dj, '$.violation[*]') END AS vs FROM d),
v AS (
  SELECT request_id, quoteID, driver_pos, dj, unnest(vs) AS vj, unnest(generate_series(1, len(vs))) AS violation_pos
  FROM d2 WHERE len(vs) > 0
  UNION ALL
  SELECT request_id, quoteID, driver_pos, dj, NULL, NULL FROM d2 WHERE vs IS NULL OR len(vs) = 0
)
SELECT request_id, quoteID, CAST(driver_pos AS INTEGER) AS driver_pos, json_extract_string(dj, '$.firstName') AS firstName,
  json_extract_string(dj, '$.lastName') AS lastName,
  CASE WHEN regexp_full_match(json_extract_string(dj, '$.DOB'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(json_extract_string(dj, '$.DOB'), '%m/%d/%Y') AS DATE) END AS dob,
  json_extract_string(dj, '$.licenseNumber') AS licenseNumber, json_extract_string(dj, '$.licenseType') AS licenseType,
  CAST(violation_pos AS INTEGER) AS violation_pos,
  CASE WHEN regexp_full_match(json_extract_string(vj, '$.occurrenceDate'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(json_extract_string(vj, '$.occurrenceDate'), '%m/%d/%Y') AS DATE) END AS occurrence_date,
  CASE WHEN regexp_full_match(json_extract_string(vj, '$.convictionDate'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(json_extract_string(vj, '$.convictionDate'), '%m/%d/%Y') AS DATE) END AS conviction_date,
  json_extract_string(vj, '$.incidentCategory') AS incidentCategory
FROM v
