WITH daily AS (
  SELECT account_id, txn_date, coalesce(sum(CASE WHEN direction = 'Inflow' THEN inflow END), 0) AS inflow,
         coalesce(sum(CASE WHEN direction = 'Outflow' THEN outflow END), 0) AS outflow, count(*) AS txn_count
  FROM (@fact_cash_flow@) GROUP BY ALL
), back AS (
  SELECT d.*, a.name AS account_name, TRY_CAST(a.currentBalance AS DECIMAL(18,2)) AS live,
         coalesce((SELECT sum(l.inflow - l.outflow) FROM daily l
                   WHERE l.account_id = d.account_id AND l.txn_date > d.txn_date), 0) AS later
  FROM daily d LEFT JOIN bank_accounts a ON a.id = d.account_id
)
SELECT account_id, txn_date, account_name, CAST(live - later - inflow + outflow AS DECIMAL(38,2)) AS opening,
       CAST(inflow AS DECIMAL(38,2)) AS inflow, CAST(outflow AS DECIMAL(38,2)) AS outflow,
       CAST(inflow - outflow AS DECIMAL(38,2)) AS net, CAST(live - later AS DECIMAL(38,2)) AS closing, txn_count
FROM back
