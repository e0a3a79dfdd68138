WITH c AS (
  SELECT PK AS pk, TRY_CAST(regexp_extract(SK, '^OrderMonth#([^#]*)#OrderYear#([^#]*)#ProducerCode#(.*)$', 1) AS INTEGER) AS m, TRY_CAST(regexp_extract(SK, '^OrderMonth#([^#]*)#OrderYear#([^#]*)#ProducerCode#(.*)$', 2) AS INTEGER) AS y,
    regexp_extract(SK, '^OrderMonth#([^#]*)#OrderYear#([^#]*)#ProducerCode#(.*)$', 3) AS p, updatedAt, OrderCounter, BindCounter, BindRatio
  FROM producer_counters WHERE regexp_matches(SK, '^OrderMonth#([^#]*)#OrderYear#([^#]*)#ProducerCode#(.*)$')
),
c1 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY pk, m, y, p ORDER BY updatedAt DESC NULLS LAST,
      OrderCounter DESC NULLS LAST, BindCounter DESC NULLS LAST, BindRatio DESC NULLS LAST) AS rn
    FROM c WHERE m IS NOT NULL AND y IS NOT NULL) WHERE rn = 1
),
k AS (
  SELECT lookup_id, 'v0ProducerCode#' || coalesce(reporttype, '') AS pk, TRY_CAST(coalesce(ordermonth, '') AS INTEGER) AS m,
    TRY_CAST(coalesce(orderyear, '') AS INTEGER) AS y, coalesce(producercode, '') AS p
  FROM bind_lookups
)
SELECT k.lookup_id, c1.pk IS NOT NULL AS found, CAST(c1.OrderCounter AS BIGINT) AS OrderCounter,
  CAST(c1.BindCounter AS BIGINT) AS BindCounter, c1.BindRatio
FROM k LEFT JOIN c1 ON k.pk = c1.pk AND k.m = c1.m AND k.y = c1.y AND k.p = c1.p
