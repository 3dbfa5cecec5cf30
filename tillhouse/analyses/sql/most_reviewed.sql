SELECT * EXCLUDE (rating_rank) FROM mart_product_quality ORDER BY reviews DESC, product_id LIMIT 10
