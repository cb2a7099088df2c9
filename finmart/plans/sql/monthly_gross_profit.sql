SELECT month, strftime(month, '%b %y') AS label, CAST(sum(gross_profit) / 1000000 AS DOUBLE) AS gross_profit_m
FROM (@fact_profitability@) p
WHERE service_line = 'delivery' AND order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY month
