WITH p AS (
  SELECT * FROM procurement_orders QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
), t AS (
  SELECT "order" AS oid,
         min(createdAt) FILTER (WHERE title = 'accepted') AS accepted_at,
         max(createdAt) FILTER (WHERE title = 'delivered') AS delivered_at,
         max(createdAt) FILTER (WHERE title = 'cancelled') AS cancelled_at,
         max(description) FILTER (WHERE title = 'cancelled') AS cancel_reason
  FROM procurement_timelines GROUP BY 1
), j AS (
  SELECT p._id AS order_id, p.createdAt AS created_at, CAST(p.updatedAt AS DATE) AS updated_date, t.accepted_at,
         t.delivered_at, t.cancelled_at, t.cancel_reason,
         (epoch_us(t.delivered_at) - epoch_us(p.createdAt)) / 60000000.0 AS fulfilment_minutes
  FROM p LEFT JOIN t ON p._id = t.oid
)
SELECT *, CASE WHEN fulfilment_minutes <= 1440 THEN 1 ELSE 0 END AS on_time,
       CASE WHEN cancelled_at IS NOT NULL THEN 1 ELSE 0 END AS is_cancelled
FROM j
