WITH p AS (
  SELECT *, coalesce(customerId, business) AS cid, CAST(date_trunc('month', createdAt) AS DATE) AS m
  FROM procurement_orders QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), g AS (
  SELECT cid, count(*) AS orders, count(*) - count(DISTINCT m) AS repeat_orders,
         max(CASE WHEN status IN ('delivered', 'DELIVERED') THEN createdAt END) AS last_order_at,
         count(*) FILTER (WHERE status IN ('delivered', 'DELIVERED')) AS delivered,
         count(*) FILTER (WHERE status IN ('cancelled', 'CANCELLED')) AS cancelled,
         count(*) FILTER (WHERE m = DATE '2025-12-01') AS orders_1m_ago,
         count(*) FILTER (WHERE m = DATE '2025-11-01') AS orders_2m_ago,
         count(*) FILTER (WHERE m = DATE '2025-10-01') AS orders_3m_ago
  FROM p GROUP BY cid
)
SELECT g.cid AS customer_id, c.businessName AS customer_name, orders, repeat_orders, last_order_at,
       coalesce(last_order_at >= TIMESTAMP '2025-11-20 00:00:00', false) AS is_active, delivered, cancelled,
       orders_1m_ago, orders_2m_ago, orders_3m_ago
FROM g LEFT JOIN procurement_customers c ON g.cid = c._id
