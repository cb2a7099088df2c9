SELECT service_line,
  CAST(coalesce(sum(revenue) FILTER (WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'), 0) AS DECIMAL(38,2)) AS revenue,
  CAST(coalesce(sum(revenue) FILTER (WHERE order_date BETWEEN DATE '2024-01-02' AND DATE '2024-12-31'), 0) AS DECIMAL(38,2)) AS prev_revenue,
  count(DISTINCT order_id) FILTER (WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31') AS orders,
  count(DISTINCT order_id) FILTER (WHERE order_date BETWEEN DATE '2024-01-02' AND DATE '2024-12-31') AS prev_orders,
  CAST(coalesce(sum(gross_profit) FILTER (WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'), 0) AS DECIMAL(38,2)) AS gross_profit,
  CAST(coalesce(sum(gross_profit) FILTER (WHERE order_date BETWEEN DATE '2024-01-02' AND DATE '2024-12-31'), 0) AS DECIMAL(38,2)) AS prev_gross_profit,
  CASE WHEN coalesce(sum(revenue) FILTER (WHERE order_date BETWEEN DATE '2024-01-02' AND DATE '2024-12-31'), 0) > 0
       THEN (CAST(coalesce(sum(revenue) FILTER (WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'), 0) AS DOUBLE)
             - CAST(sum(revenue) FILTER (WHERE order_date BETWEEN DATE '2024-01-02' AND DATE '2024-12-31') AS DOUBLE)) * 100
            / CAST(sum(revenue) FILTER (WHERE order_date BETWEEN DATE '2024-01-02' AND DATE '2024-12-31') AS DOUBLE)
  END AS revenue_change_pct
FROM (@fact_profitability@) p
WHERE order_date BETWEEN DATE '2024-01-02' AND DATE '2025-12-31'
GROUP BY service_line
