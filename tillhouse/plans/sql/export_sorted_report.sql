SELECT row_number() OVER (ORDER BY revenue_rank, customer_id) AS line_number, *
FROM mart_sales_by_customer
