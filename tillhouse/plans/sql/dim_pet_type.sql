WITH pets AS (
    SELECT customer_pet_type AS pet_type, coalesce(pet_category, '') AS pet_category FROM staged
)
SELECT DISTINCT dense_rank() OVER (ORDER BY pets)::INTEGER AS pet_type_id, *
FROM pets
WHERE pet_type <> ''
