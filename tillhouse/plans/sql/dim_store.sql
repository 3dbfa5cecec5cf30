SELECT store_id, store.name, store_location AS location, store.city,
       COLUMNS('^store_(state|country|phone|email)$') AS "\1"
FROM first_stores
