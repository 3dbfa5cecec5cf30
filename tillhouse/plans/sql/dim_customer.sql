SELECT customer_id, COLUMNS('^customer_(first_name|last_name)$') AS "\1", age,
       COLUMNS('^customer_(email|country|postal_code)$') AS "\1",
       (SELECT pet_type_id FROM dim_pet_type AS pet
        WHERE pet.pet_type = customer_pet_type
          AND pet.pet_category = coalesce(first_customers.pet_category, '')) AS pet_type_id,
       COLUMNS('^customer_(pet_name|pet_breed)$') AS "\1"
FROM first_customers
