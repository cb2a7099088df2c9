WITH g AS (
  SELECT CASE WHEN customer_name IS NULL OR trim(customer_name) = '' THEN 'Unknown' ELSE customer_name END AS customer_name,
         count(*) AS orders, sum(revenue) AS revenue
  FROM (@fact_revenue@) r
  WHERE service_line = 'delivery' AND order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_name) AS INTEGER) AS rank, customer_name,
       orders, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(revenue AS DOUBLE) / orders AS order_value
FROM g ORDER BY revenue DESC NULLS LAST, customer_name LIMIT 15
