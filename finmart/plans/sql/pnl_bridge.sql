WITH s AS (
  SELECT sum(revenue) AS revenue, sum(cogs) AS cogs, sum(gross_profit) AS gp
  FROM (@fact_profitability@) p WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
), e AS (
  SELECT coalesce(sum(outflow), 0) AS expenses
  FROM (@fact_cash_flow@) f WHERE type = 'debit' AND txn_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
)
SELECT step_order, step, CAST(amount AS DECIMAL(38,2)) AS amount FROM (
  SELECT 1 AS step_order, 'Revenue' AS step, revenue AS amount FROM s, e WHERE revenue > 0
  UNION ALL SELECT 2, 'COGS', cogs FROM s, e WHERE revenue > 0
  UNION ALL SELECT 3, 'Gross Profit', gp FROM s, e WHERE revenue > 0
  UNION ALL SELECT 4, 'Operating Expenses', expenses FROM s, e WHERE revenue > 0
  UNION ALL SELECT 5, 'Net', gp - expenses FROM s, e WHERE revenue > 0)
