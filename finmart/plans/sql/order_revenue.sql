WITH p AS (
  SELECT * FROM procurement_orders QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
)
SELECT p._id AS order_id, coalesce(p.customerId, p.business) AS customer_id, c.businessName AS customer_name,
       CAST(CAST(CASE WHEN NOT isnan(deliveryFee) THEN deliveryFee END AS VARCHAR) AS DECIMAL(18,2)) AS delivery_fee,
       p.coupon,
       CAST(CAST(CASE WHEN NOT isnan(serviceCharge) THEN serviceCharge END AS VARCHAR) AS DECIMAL(18,2)) AS service_charge,
       CAST(CAST(CASE WHEN NOT isnan(totalPrice) THEN totalPrice END AS VARCHAR) AS DECIMAL(18,2)) AS total,
       CAST(CAST(CASE WHEN NOT isnan(subtotal) THEN subtotal END AS VARCHAR) AS DECIMAL(18,2)) AS subtotal,
       p.status, CAST(p.createdAt AS DATE) AS order_date, CAST(p.deliveredAt AS DATE) AS delivered_date,
       CAST(p.updatedAt AS DATE) AS updated_date, p.createdAt AS created_at
FROM p LEFT JOIN procurement_customers c ON coalesce(p.customerId, p.business) = c._id
