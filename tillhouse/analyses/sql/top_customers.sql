SELECT * FROM mart_sales_by_customer ORDER BY revenue_rank, customer_id LIMIT 10
