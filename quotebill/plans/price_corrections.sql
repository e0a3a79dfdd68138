WITH ext AS (
  SELECT *, upper(reportType) AS report_type, CAST(year(firstOrderDate) * 100 + month(firstOrderDate) AS INTEGER) AS order_yyyymm
  FROM quote_ledger
  WHERE upper(reportType) IN ('MVR', 'CLUE') AND firstOrderDate IS NOT NULL
    AND ingestion_yyyymmdd >= CAST(strftime(date_trunc('month', firstOrderDate), '%Y%m%d') AS INTEGER)
    AND ingestion_yyyymmdd <= CAST(strftime(last_day(date_trunc('month', firstOrderDate) + INTERVAL 2 MONTH), '%Y%m%d') AS INTEGER)
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY report_type, order_yyyymm, quoteID ORDER BY (currenttimestamp IS NULL) DESC, currenttimestamp DESC NULLS LAST, correlationId DESC NULLS LAST,
      baseState DESC NULLS LAST, producerCode DESC NULLS LAST, reportType DESC NULLS LAST,
      costPerReport DESC NULLS LAST, quoteDate DESC NULLS LAST, policyNumber DESC NULLS LAST,
      policyIssueDate DESC NULLS LAST) AS rn,
    max(totalOrderedDrivers) OVER (PARTITION BY report_type, order_yyyymm, quoteID) AS mx,
    min(firstOrderDate) OVER (PARTITION BY report_type, order_yyyymm, quoteID) AS order_day
  FROM ext
),
txn AS (
  SELECT row_number() OVER () AS id, report_type, order_yyyymm, coalesce(producerCode, '') AS producerCode, upper(baseState) AS state, order_day,
    policyNumber IS NOT NULL AND policyNumber <> '' AS bound,
    CASE WHEN quoteID IS NULL THEN 0 ELSE coalesce(mx, 0) END AS drivers, CAST(coalesce(costPerReport, 0) AS DECIMAL(18,4)) AS billed
  FROM ranked WHERE rn = 1
),
held AS (
  SELECT id, costPerReport AS price, row_number() OVER (PARTITION BY id ORDER BY validFrom DESC, recordedAt DESC) AS rn
  FROM txn JOIN price_history p ON p.BaseState = state AND p.ReportType = report_type AND validFrom <= order_day
),
priced AS (SELECT txn.*, coalesce(price, billed) AS right_price FROM txn LEFT JOIN held ON held.id = txn.id AND rn = 1),
bills AS (
  SELECT report_type, order_yyyymm, producerCode,
    round_even(CAST(count(*) FILTER (WHERE bound) AS DOUBLE) / count(*) * 100, 0) >= 50 AS waived,
    coalesce(sum(drivers * billed) FILTER (WHERE NOT bound), 0) AS billed,
    coalesce(sum(drivers * right_price) FILTER (WHERE NOT bound), 0) AS owed,
    CAST(count(*) FILTER (WHERE right_price <> billed) AS BIGINT) AS repriced_quotes
  FROM priced GROUP BY ALL
),
amounts AS (
  SELECT *, CASE WHEN waived THEN 0.0 ELSE CAST(round_even(billed, 2) AS DOUBLE) END AS billed_amount,
    CASE WHEN waived THEN 0.0 ELSE CAST(round_even(owed, 2) AS DOUBLE) END AS right_amount
  FROM bills
)
SELECT report_type, order_yyyymm, producerCode, billed_amount, right_amount, round(right_amount - billed_amount, 2) AS correction, repriced_quotes
FROM amounts
