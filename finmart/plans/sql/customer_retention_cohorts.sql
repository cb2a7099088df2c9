WITH r AS (
  SELECT service_line, customer_id, month, revenue FROM (@fact_revenue@) WHERE customer_id IS NOT NULL
), f AS (
  SELECT service_line, customer_id, min(month) AS cohort_month FROM r GROUP BY ALL
), s AS (
  SELECT service_line, cohort_month, count(*) AS cohort_size FROM f GROUP BY ALL
)
SELECT r.service_line, f.cohort_month, CAST(datediff('month', f.cohort_month, r.month) AS INTEGER) AS months_since,
       any_value(s.cohort_size) AS cohort_size, count(DISTINCT r.customer_id) AS active_customers, count(*) AS orders,
       CAST(coalesce(sum(r.revenue), 0) AS DECIMAL(38,2)) AS revenue,
       100.0::DOUBLE * count(DISTINCT r.customer_id) / any_value(s.cohort_size) AS retention_pct
FROM r JOIN f USING (service_line, customer_id) JOIN s USING (service_line, cohort_month)
GROUP BY 1, 2, 3
