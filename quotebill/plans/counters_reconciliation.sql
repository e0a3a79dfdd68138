WITH ext AS (
  SELECT *, upper(reportType) AS report_type,
    CAST(year(firstOrderDate) * 100 + month(firstOrderDate) AS INTEGER) AS order_yyyymm
  FROM quote_ledger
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
),
stored0 AS (
  SELECT substr(PK, 16) AS report_type,
    TRY_CAST(regexp_extract(SK, '^OrderMonth#([^#]*)#OrderYear#([^#]*)#ProducerCode#(.*)$', 2) AS INTEGER) AS order_year,
    TRY_CAST(regexp_extract(SK, '^OrderMonth#([^#]*)#OrderYear#([^#]*)#ProducerCode#(.*)$', 1) AS INTEGER) AS order_month,
    regexp_extract(SK, '^OrderMonth#([^#]*)#OrderYear#([^#]*)#ProducerCode#(.*)$', 3) AS producerCode, OrderCounter, BindCounter, updatedAt
  FROM producer_counters
  WHERE PK IN ('v0ProducerCode#MVR', 'v0ProducerCode#CLUE') AND regexp_matches(SK, '^OrderMonth#([^#]*)#OrderYear#([^#]*)#ProducerCode#(.*)$')
    AND OrderCounter IS NOT NULL AND BindCounter IS NOT NULL
),
stored AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY report_type, order_year, order_month, producerCode
      ORDER BY updatedAt DESC NULLS LAST, OrderCounter DESC, BindCounter DESC) AS rn
    FROM stored0 WHERE order_year IS NOT NULL AND order_month IS NOT NULL) WHERE rn = 1
),
computed AS (
  SELECT report_type, CAST(order_yyyymm // 100 AS INTEGER) AS order_year, CAST(order_yyyymm % 100 AS INTEGER) AS order_month,
    producerCode, orderCounter AS computed_orders, bindCounter AS computed_binds
  FROM owed
)
SELECT coalesce(s.report_type, c.report_type) AS report_type, coalesce(s.order_year, c.order_year) AS order_year,
  coalesce(s.order_month, c.order_month) AS order_month, coalesce(s.producerCode, c.producerCode) AS producerCode,
  CAST(s.OrderCounter AS BIGINT) AS stored_orders, CAST(s.BindCounter AS BIGINT) AS stored_binds,
  c.computed_orders, c.computed_binds,
  CASE WHEN s.OrderCounter IS NULL THEN 'computed_only' WHEN c.computed_orders IS NULL THEN 'stored_only'
       WHEN s.OrderCounter = c.computed_orders AND s.BindCounter = c.computed_binds THEN 'match' ELSE 'differs' END AS status
FROM stored s FULL OUTER JOIN computed c
  ON s.report_type = c.report_type AND s.order_year = c.order_year AND s.order_month = c.order_month
 AND s.producerCode = c.producerCode
