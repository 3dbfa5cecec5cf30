SELECT year, category_name, product_id, product_name, sum(total)::DOUBLE AS revenue,
       rank() OVER (PARTITION BY year, category_name ORDER BY sum(total) DESC) AS revenue_rank
FROM sales JOIN first_products USING (product_id)
WHERE total IS NOT NULL
GROUP BY year, category_name, product_id, product_name
QUALIFY revenue_rank <= 10
