SELECT DISTINCT ON (customer_id) COLUMNS('^customer_'), pet_category, age, id AS first_id
FROM readings
WHERE customer_id <> 0
ORDER BY customer_id, id, customer_first_name, customer_last_name, customer_age, customer_email,
         customer_country, customer_postal_code, customer_pet_type, customer_pet_name,
         customer_pet_breed, pet_category
