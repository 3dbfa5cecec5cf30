SELECT coalesce(first_suppliers.supplier_country, 'Unknown') AS supplier_country,
       count(DISTINCT supplier) AS supplier_count, count(DISTINCT product_id) AS product_count,
       rounded_sum_of(total) AS total_revenue,
       rank() OVER (ORDER BY sum(total) DESC) AS country_rank
FROM sales JOIN first_products USING (product_id) JOIN first_suppliers USING (supplier)
GROUP BY first_suppliers.supplier_country
