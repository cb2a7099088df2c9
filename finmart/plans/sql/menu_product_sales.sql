WITH o AS (
  SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), l AS (
  SELECT _id, CAST(createdAt AS DATE) AS day, unnest(products) AS line FROM o
  WHERE lower(status) = 'delivered' AND CAST(createdAt AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
), s AS (
  SELECT line.product AS product, count(DISTINCT _id) AS orders, sum(line.quantity) AS quantity, max(day) AS last_sold,
         sum(CAST(CAST(CASE WHEN NOT isnan(line.price) THEN line.price END AS VARCHAR) AS DECIMAL(18,2))
             * line.quantity) AS amount
  FROM l GROUP BY ALL
), p AS (
  SELECT * FROM delivery_products QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
)
SELECT coalesce(p._id, s.product) AS product_id, p.name, p.active, p._id IS NOT NULL AS in_catalogue,
       CAST(CAST(CASE WHEN NOT isnan(p.unitPrice) THEN p.unitPrice END AS VARCHAR) AS DECIMAL(18,2)) AS list_price,
       coalesce(s.orders, 0) AS orders, CAST(coalesce(s.quantity, 0) AS BIGINT) AS quantity,
       CAST(coalesce(s.amount, 0) AS DECIMAL(38,2)) AS amount, s.last_sold,
       100.0::DOUBLE * coalesce(s.amount, 0) / nullif(sum(s.amount) OVER (), 0) AS share_pct
FROM p FULL JOIN s ON p._id = s.product
