-- The fact without sale_id, whose order among equal ids is the job's own.
SELECT id, dense_rank() OVER (ORDER BY day)::INTEGER AS date_id, customer_id, seller_id, product_id,
       store_id, quantity, total::DOUBLE AS total_price
FROM sales LEFT JOIN first_stores USING (store)
