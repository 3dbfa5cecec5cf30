SELECT store_id, store.name, store.city, store_country AS country, store_phone AS phone, is_new
FROM grown_stores
