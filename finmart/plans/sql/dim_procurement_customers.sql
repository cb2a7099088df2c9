SELECT _id AS customer_id, businessName AS business_name FROM procurement_customers
