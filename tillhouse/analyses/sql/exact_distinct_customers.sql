SELECT category_name, coalesce(sales.year, 0) AS year, coalesce(sales.month, 0) AS month,
       count(*) AS total_orders, count(DISTINCT customer_id) AS customers
FROM sales JOIN first_products USING (product_id)
WHERE customer_id <> 0
GROUP BY category_name, ROLLUP (sales.year, sales.month)
