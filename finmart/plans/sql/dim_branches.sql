SELECT _id AS branch_id, name, address, state, lga, lat AS latitude, lng AS longitude, isHeadquarters AS is_headquarters,
       createdAt AS created_at, updatedAt AS updated_at, isActive AS active
FROM delivery_branches
