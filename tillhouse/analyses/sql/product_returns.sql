SELECT product_id, product_name, rating::DOUBLE AS rating,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
       coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned,
       coalesce(-sum(total) FILTER (quantity < 0), 0)::DOUBLE AS refunded,
       units_returned / nullif(units_sold, 0) AS return_rate
FROM sales JOIN first_products USING (product_id)
GROUP BY product_id, product_name, first_products.rating
