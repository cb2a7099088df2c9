WITH r AS (
  SELECT month, sum(revenue) AS revenue FROM (@fact_revenue@) f
  WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY month
), e AS (
  SELECT month, sum(outflow) AS expenses FROM (@fact_cash_flow@) c
  WHERE type = 'debit' AND txn_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY month
)
SELECT coalesce(r.month, e.month) AS month, strftime(coalesce(r.month, e.month), '%b %y') AS label,
       CAST(coalesce(r.revenue, 0) AS DOUBLE) / 1000000 AS revenue_m,
       CAST(coalesce(e.expenses, 0) AS DOUBLE) / 1000000 AS expenses_m,
       CAST(coalesce(r.revenue, 0) - coalesce(e.expenses, 0) AS DOUBLE) / 1000000 AS net_m
FROM r FULL OUTER JOIN e ON r.month = e.month
