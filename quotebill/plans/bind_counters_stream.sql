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
state AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY quoteID, reportType ORDER BY seq DESC, record_id DESC) AS srn FROM pub
  ) WHERE srn = 1
),
counters AS (
  SELECT reportType, CAST(year(firstOrderDate) AS INTEGER) AS order_year, CAST(month(firstOrderDate) AS INTEGER) AS order_month,
    key AS producerCode, CAST(count(*) AS BIGINT) AS OrderCounter,
    CAST(count(*) FILTER (WHERE policyNumber IS NOT NULL AND policyNumber <> '') AS BIGINT) AS BindCounter
  FROM state WHERE firstOrderDate IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT 'v0ProducerCode#' || reportType AS PK,
  'OrderMonth#' || CAST(order_month AS VARCHAR) || '#OrderYear#' || CAST(order_year AS VARCHAR) || '#ProducerCode#' || producerCode AS SK, OrderCounter, BindCounter, CAST(round_even(CAST(BindCounter AS DOUBLE) / OrderCounter * 100, 0) AS INTEGER) AS BindRatio
FROM counters
