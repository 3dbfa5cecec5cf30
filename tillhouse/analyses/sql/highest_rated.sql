SELECT * FROM mart_product_quality ORDER BY rating_rank, product_id LIMIT 10
