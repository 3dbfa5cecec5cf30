SELECT supplier_id, min(supplier.name) AS supplier_name,
       coalesce(min(supplier_country), 'Unknown') AS country,
       rounded_sum_of(total) AS total_revenue, rounded_mean_of(price) AS avg_item_price,
       count(DISTINCT product_id) AS product_count,
       rank() OVER (ORDER BY sum(total) DESC) AS revenue_rank
FROM sales JOIN first_products USING (product_id) JOIN first_suppliers USING (supplier)
GROUP BY supplier_id
