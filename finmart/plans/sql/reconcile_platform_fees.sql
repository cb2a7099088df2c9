WITH o AS (
  SELECT reference, count(*) AS orders,
         sum(CAST(CAST(CASE WHEN NOT isnan(serviceCharge) THEN serviceCharge END AS VARCHAR) AS DECIMAL(18,2))) AS charged
  FROM (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1)
  WHERE lower(status) = 'delivered' GROUP BY ALL
), e AS (
  SELECT reference, count(*) AS entries,
         sum(CAST(CAST(CASE WHEN NOT isnan(amount) THEN amount END AS VARCHAR) AS DECIMAL(18,2))) AS booked
  FROM (SELECT * FROM delivery_revenue_ledgers
        QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1)
  GROUP BY ALL
), b AS (
  SELECT coalesce(o.reference, e.reference) AS reference, coalesce(orders, 0) AS orders, coalesce(charged, 0) AS charged,
         coalesce(entries, 0) AS entries, coalesce(booked, 0) AS booked
  FROM o FULL JOIN e ON o.reference IS NOT DISTINCT FROM e.reference
)
SELECT reference, orders, CAST(charged AS DECIMAL(38,2)) AS charged, entries, CAST(booked AS DECIMAL(38,2)) AS booked,
       CAST(booked - charged AS DECIMAL(38,2)) AS difference,
       CASE WHEN entries = 0 THEN 'missing' WHEN orders = 0 THEN 'unknown' WHEN booked = charged THEN 'matched'
            ELSE 'mismatch' END AS match_status
FROM b
