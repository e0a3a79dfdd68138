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
    TRY_CAST(json_extract_string(im, '$.payload.M.{PAYLOAD_KEY}.M.totalOrderedDrivers.N') AS INTEGER) AS totalOrderedDrivers,
    coalesce(TRY_CAST(json_extract_string(im, '$.costPerReport.N') AS DOUBLE), 0) AS costPerReport,
    json_extract_string(im, '$.payload.M.{PAYLOAD_KEY}.M.baseState.S') AS baseState,
    coalesce(json_extract_string(im, '$.payload.M.{PAYLOAD_KEY}.M.producerCode.S'), json_extract_string(im, '$.payload.M.{PAYLOAD_KEY}.M.producerCode.N')) AS key,
    json_extract_string(im, '$.payload.M.{PAYLOAD_KEY}.M.quoteID.S') AS quoteID, json_extract_string(im, '$.ReportType.S') AS reportType,
    json_extract_string(im, '$.PK.S') AS PK, json_extract_string(im, '$.CorrelationID.S') AS CorrelationID,
    json_extract_string(im, '$.payload.M.{PAYLOAD_KEY}.M.policyNumber.S') AS policyNumber, CASE WHEN regexp_full_match(json_extract_string(im, '$.payload.M.{PAYLOAD_KEY}.M.firstOrderDate.S'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(json_extract_string(im, '$.payload.M.{PAYLOAD_KEY}.M.firstOrderDate.S'), '%m/%d/%Y') AS DATE) END AS firstOrderDate
  FROM cls WHERE reason IS NULL
),
landed AS (
  SELECT *, key AS producerCode, created_at AS currenttimestamp, CAST(NULL AS TIMESTAMP) AS quoteDate,
    CAST(NULL AS TIMESTAMP) AS policyIssueDate, CAST(strftime(arrived_at, '%Y%m%d') AS INTEGER) AS ingestion_yyyymmdd
  FROM pub
),
ext AS (
  SELECT *, upper(reportType) AS report_type,
    CAST(year(firstOrderDate) * 100 + month(firstOrderDate) AS INTEGER) AS order_yyyymm
  FROM landed
  WHERE upper(reportType) IN ('MVR', 'CLUE') AND firstOrderDate IS NOT NULL
    AND ingestion_yyyymmdd BETWEEN CAST(strftime(date_trunc('month', firstOrderDate), '%Y%m%d') AS INTEGER)
      AND CAST(strftime(last_day(date_trunc('month', firstOrderDate) + INTERVAL 2 MONTH), '%Y%m%d') AS INTEGER)
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY report_type, order_yyyymm, quoteID ORDER BY (currenttimestamp IS NULL) DESC, currenttimestamp DESC NULLS LAST, correlationId DESC NULLS LAST,
      baseState DESC NULLS LAST, producerCode DESC NULLS LAST, reportType DESC NULLS LAST,
      costPerReport DESC NULLS LAST, quoteDate DESC NULLS LAST, policyNumber DESC NULLS LAST,
      policyIssueDate DESC NULLS LAST) AS rn,
    max(totalOrderedDrivers) OVER (PARTITION BY report_type, order_yyyymm, quoteID) AS mx
  FROM ext
),
txn AS (
  SELECT report_type, order_yyyymm, coalesce(producerCode, '') AS producerCode, coalesce(quoteID, '') AS quoteId,
    CAST(coalesce(costPerReport, 0) AS DOUBLE) AS costPerReport, coalesce(policyNumber, '') AS policyNumber,
    CASE WHEN policyNumber IS NOT NULL AND policyNumber <> '' THEN 'Y' ELSE 'N' END AS waived,
    CAST(CASE WHEN quoteID IS NULL THEN 0 ELSE coalesce(mx, 0) END AS BIGINT) AS orderedDriversForCurrReq
  FROM ranked WHERE rn = 1
),
bills AS (
  SELECT report_type, order_yyyymm, producerCode, CAST(count(*) AS BIGINT) AS orderCounter,
    CAST(count(*) FILTER (WHERE policyNumber <> '') AS BIGINT) AS bindCounter,
    sum(CASE WHEN waived = 'N' THEN orderedDriversForCurrReq * CAST(costPerReport AS DECIMAL(18,4)) END) AS gross
  FROM txn GROUP BY report_type, order_yyyymm, producerCode
),
rated AS (
  SELECT *, CAST(round_even(CAST(bindCounter AS DOUBLE) / orderCounter * 100, 0) AS INTEGER) AS bind_ratio
  FROM bills
),
owed AS (
  SELECT *, CASE WHEN bind_ratio >= 50 THEN 0.0 ELSE coalesce(CAST(round_even(gross, 2) AS DOUBLE), 0.0) END AS total_amount
  FROM rated
)
SELECT report_type, order_yyyymm, producerCode, bind_ratio, total_amount, orderCounter, bindCounter FROM owed
