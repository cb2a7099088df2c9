SELECT _id AS customer_id, businessName AS business_name, active, businessType AS business_type,
       createdAt AS created_at, updatedAt AS updated_at
FROM delivery_customers QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
