SELECT CASE lower(payment_method) WHEN 'credit' THEN 'Credit' WHEN 'paystack' THEN 'Gateway'
            WHEN 'wallet' THEN 'Wallet' ELSE 'Transfer' END AS method,
       count(*) AS orders, CAST(sum(revenue) / 1000000 AS DOUBLE) AS revenue_m
FROM (@fact_revenue@) r
WHERE service_line = 'procurement' AND order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY 1
