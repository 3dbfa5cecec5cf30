SELECT id, day, year(day)::INTEGER AS year, month(day)::INTEGER AS month,
       customer_id, seller_id, product_id, store, quantity, total
FROM readings
WHERE day IS NOT NULL
