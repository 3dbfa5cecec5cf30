SELECT * FROM mart_sales_by_product ORDER BY revenue_rank, product_id LIMIT 10
