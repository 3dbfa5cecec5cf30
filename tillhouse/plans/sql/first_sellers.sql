SELECT DISTINCT ON (seller_id) COLUMNS('^seller_')
FROM readings
WHERE seller_id <> 0
ORDER BY seller_id, id, seller_first_name, seller_last_name, seller_email, seller_country,
         seller_postal_code
