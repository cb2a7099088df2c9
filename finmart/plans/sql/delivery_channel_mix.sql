SELECT CASE lower(payment_method) WHEN 'chowdeck' THEN 'Chowdeck' WHEN 'glovo' THEN 'Glovo'
            WHEN 'transfer' THEN 'Transfer' WHEN 'bank transfer' THEN 'Transfer' WHEN 'card' THEN 'Card'
            WHEN 'cash' THEN 'Cash' ELSE 'Other' END AS channel,
       count(*) AS orders, CAST(sum(revenue) / 1000000 AS DOUBLE) AS revenue_m
FROM (@fact_revenue@) r
WHERE service_line = 'delivery' AND order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY 1
