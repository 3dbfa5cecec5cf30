SELECT * FROM mart_sales_by_store ORDER BY revenue_rank, store_id LIMIT 5
