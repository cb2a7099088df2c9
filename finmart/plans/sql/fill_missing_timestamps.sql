SELECT _id AS order_id,
       coalesce(createdAt, TIMESTAMP '2020-01-01') AS created_at, coalesce(updatedAt, TIMESTAMP '2020-01-01') AS updated_at,
       coalesce(shippedAt, TIMESTAMP '2020-01-01') AS shipped_at, coalesce(deliveredAt, TIMESTAMP '2020-01-01') AS delivered_at,
       coalesce(cancelledAt, TIMESTAMP '2020-01-01') AS cancelled_at
FROM procurement_orders QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
