SELECT order_id, reference, customer_name, payment_status, invoice_date, days_outstanding, bucket, outstanding
FROM (@fact_ar_aging@) a
