SELECT * EXCLUDE (rating_rank)
FROM mart_product_quality
WHERE product_id IN (SELECT product_id FROM first_products WHERE rating IS NOT NULL)
ORDER BY rating, product_id
LIMIT 10
