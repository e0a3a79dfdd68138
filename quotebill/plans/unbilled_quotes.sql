WITH rows_ AS (
  SELECT *, upper(reportType) AS report_type, date_trunc('month', firstOrderDate) AS order_month,
    coalesce(ingestion_yyyymmdd BETWEEN CAST(strftime(date_trunc('month', firstOrderDate), '%Y%m%d') AS INTEGER)
      AND CAST(strftime(last_day(date_trunc('month', firstOrderDate) + INTERVAL 2 MONTH), '%Y%m%d') AS INTEGER), false) AS in_cycle
  FROM quote_ledger WHERE quoteID IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY quoteID, report_type ORDER BY latest) AS rn,
    row_number() OVER (PARTITION BY quoteID, report_type, order_month, in_cycle ORDER BY latest) AS cycle_rn
  FROM (
    SELECT *, row_number() OVER (ORDER BY (currenttimestamp IS NULL) DESC, currenttimestamp DESC NULLS LAST, correlationId DESC NULLS LAST,
      baseState DESC NULLS LAST, producerCode DESC NULLS LAST, reportType DESC NULLS LAST,
      costPerReport DESC NULLS LAST, quoteDate DESC NULLS LAST, policyNumber DESC NULLS LAST,
      policyIssueDate DESC NULLS LAST) AS latest FROM rows_)
),
quotes AS (
  SELECT quoteID, report_type, coalesce(max(producerCode) FILTER (WHERE rn = 1), '') AS producerCode,
    coalesce(max(policyNumber) FILTER (WHERE rn = 1), '') AS policy, CAST(max(totalOrderedDrivers) AS BIGINT) AS drivers,
    CASE WHEN report_type NOT IN ('MVR', 'CLUE') THEN 'type'
      WHEN count(firstOrderDate) = 0 THEN 'no_order_date'
      WHEN NOT bool_or(in_cycle) THEN 'late'
      WHEN count(*) FILTER (WHERE in_cycle AND cycle_rn = 1 AND coalesce(costPerReport, 0) <> 0) = 0 THEN 'no_price' END AS reason
  FROM ranked GROUP BY quoteID, report_type
)
SELECT quoteID, report_type, producerCode, drivers, reason FROM quotes WHERE policy = '' AND drivers > 0 AND reason IS NOT NULL
