WITH d AS (
  SELECT * FROM delivery_customers QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1
)
SELECT _id AS customer_id,
       coalesce(nullif(trim(businessName), ''), nullif(trim(concat_ws(' ', firstName, lastName)), '')) AS customer_name,
       email, phoneNumber AS phone, businessType AS business_type, CAST(active AS VARCHAR) AS active,
       CAST(createdAt AS DATE) AS created_date, 'delivery' AS service_line
FROM d
UNION ALL
SELECT _id, businessName, NULL, NULL, NULL, CAST(verified AS VARCHAR), NULL, 'procurement' FROM procurement_customers
