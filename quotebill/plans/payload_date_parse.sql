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
flat AS (
  SELECT request_id, json_extract_string(pj, '$.quoteID') AS quoteID, json_extract_string(pj, '$.producerCode') AS producerCode, json_extract_string(pj, '$.lob') AS lob, json_extract_string(pj, '$.baseState') AS baseState, json_extract_string(pj, '$.startDate') AS startDate, json_extract_string(pj, '$.reportType') AS reportType, json_extract_string(pj, '$.orderDate') AS orderDate, json_extract_string(pj, '$.orderTime') AS orderTime, json_extract_string(pj, '$.quoteDate') AS quoteDate, json_extract_string(pj, '$.quoteTime') AS quoteTime,
    CASE lower(json_extract_string(pj, '$.policyIssued')) WHEN 'true' THEN true WHEN 'false' THEN false END AS policyIssued,
    json_extract_string(pj, '$.policyIssueDate') AS policyIssueDate, json_extract_string(pj, '$.policyIssueTime') AS policyIssueTime, json_extract_string(pj, '$.policyNumber') AS policyNumber,
    CASE lower(CASE WHEN list_contains(json_keys(pj), 'shallOrderFlag') THEN json_extract_string(pj, '$.shallOrderFlag') ELSE json_extract_string(pj, '$.shallOrderflag') END)
      WHEN 'true' THEN true WHEN 'false' THEN false END AS shallOrderFlag,
    TRY_CAST(json_extract_string(pj, '$.tracker') AS INTEGER) AS tracker,
    TRY_CAST(CASE WHEN list_contains(json_keys(pj), 'totalDrivers') THEN json_extract_string(pj, '$.totalDrivers') ELSE json_extract_string(pj, '$.totalDriver') END AS INTEGER) AS totalDrivers,
    pj AS payload, resource, correlation_id, received_at,
    json_extract_string(pj, '$.firstOrderDate') AS fod, TRY_CAST(json_extract_string(pj, '$.totalOrderedDrivers') AS INTEGER) AS tod
  FROM val WHERE reason IS NULL AND resource = '{SAVE_ROUTE}'
)
SELECT request_id, CASE WHEN regexp_full_match(fod, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(fod, '%m/%d/%Y') AS DATE) END AS first_order_date, CASE WHEN regexp_full_match(startDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(startDate, '%m/%d/%Y') AS DATE) END AS start_date,
  CASE WHEN CASE WHEN regexp_full_match(orderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(orderDate, '%m/%d/%Y') AS DATE) END IS NULL THEN NULL
    WHEN orderTime IS NULL OR orderTime = '' THEN CAST(CASE WHEN regexp_full_match(orderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(orderDate, '%m/%d/%Y') AS DATE) END AS TIMESTAMP)
    WHEN regexp_full_match(orderTime, '[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(strftime(CASE WHEN regexp_full_match(orderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(orderDate, '%m/%d/%Y') AS DATE) END, '%Y-%m-%d') || ' ' || orderTime, '%Y-%m-%d %H:%M:%S') END AS order_ts,
  CASE WHEN CASE WHEN regexp_full_match(quoteDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(quoteDate, '%m/%d/%Y') AS DATE) END IS NULL THEN NULL
    WHEN quoteTime IS NULL OR quoteTime = '' THEN CAST(CASE WHEN regexp_full_match(quoteDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(quoteDate, '%m/%d/%Y') AS DATE) END AS TIMESTAMP)
    WHEN regexp_full_match(quoteTime, '[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(strftime(CASE WHEN regexp_full_match(quoteDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(quoteDate, '%m/%d/%Y') AS DATE) END, '%Y-%m-%d') || ' ' || quoteTime, '%Y-%m-%d %H:%M:%S') END AS quote_ts,
  CASE WHEN CASE WHEN regexp_full_match(policyIssueDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(policyIssueDate, '%m/%d/%Y') AS DATE) END IS NULL THEN NULL
    WHEN policyIssueTime IS NULL OR policyIssueTime = '' THEN CAST(CASE WHEN regexp_full_match(policyIssueDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(policyIssueDate, '%m/%d/%Y') AS DATE) END AS TIMESTAMP)
    WHEN regexp_full_match(policyIssueTime, '[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(strftime(CASE WHEN regexp_full_match(policyIssueDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(policyIssueDate, '%m/%d/%Y') AS DATE) END, '%Y-%m-%d') || ' ' || policyIssueTime, '%Y-%m-%d %H:%M:%S') END AS policy_issue_ts
FROM flat
