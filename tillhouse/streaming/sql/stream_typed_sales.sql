SELECT message_id, sent_utc AS sent_at, day AS sale_date, customer_id, seller_id, product_id, quantity,
       total::DOUBLE AS total_price, days_late
FROM messages
WHERE day IS NOT NULL
