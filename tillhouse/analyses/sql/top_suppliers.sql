SELECT * FROM mart_sales_by_supplier ORDER BY revenue_rank, supplier_id LIMIT 5
