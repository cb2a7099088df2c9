SELECT order_id, reference, customer_name, invoice_date, days_outstanding, outstanding
FROM (@fact_ar_aging@) a WHERE bucket = '90+ days'
