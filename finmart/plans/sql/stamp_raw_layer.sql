SELECT md5(_id) AS id_hash_key, _id, status, updatedAt, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS record_load_date
FROM delivery_orders
