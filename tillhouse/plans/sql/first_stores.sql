SELECT DISTINCT ON (store) dense_rank() OVER (ORDER BY store)::INTEGER AS store_id, store,
       store_location, store_state, store_country, store_phone, store_email
FROM readings
WHERE store IS NOT NULL
ORDER BY store, id, store_location, store_state, store_country, store_phone, store_email
