WITH told AS (
  SELECT quoteID, upper(reportType) AS report_type, currenttimestamp AS moment, coalesce(producerCode, '') AS producerCode,
    coalesce(policyNumber, '') AS policyNumber, totalOrderedDrivers, costPerReport
  FROM quote_ledger WHERE quoteID IS NOT NULL AND currenttimestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY quoteID, upper(reportType), currenttimestamp ORDER BY correlationId DESC NULLS LAST,
    quote_ledger.producerCode DESC NULLS LAST, quote_ledger.policyNumber DESC NULLS LAST,
    totalOrderedDrivers DESC NULLS LAST, costPerReport DESC NULLS LAST) = 1
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY quoteID, report_type ORDER BY moment)
    - row_number() OVER (PARTITION BY quoteID, report_type, producerCode, policyNumber, totalOrderedDrivers, costPerReport ORDER BY moment) AS run
  FROM told
),
periods AS (
  SELECT quoteID, report_type, min(moment) AS valid_from, producerCode, policyNumber, totalOrderedDrivers, costPerReport, CAST(count(*) AS BIGINT) AS updates
  FROM numbered GROUP BY quoteID, report_type, producerCode, policyNumber, totalOrderedDrivers, costPerReport, run
)
SELECT quoteID, report_type, valid_from, lead(valid_from) OVER (PARTITION BY quoteID, report_type ORDER BY valid_from) AS valid_to,
  producerCode, policyNumber, totalOrderedDrivers, costPerReport, updates
FROM periods
