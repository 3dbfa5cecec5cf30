SELECT product_id, product_name, category_name, sum(quantity)::BIGINT AS total_quantity,
       count(*) AS sales_count, sum(total)::DOUBLE AS revenue
FROM sales JOIN first_products USING (product_id)
GROUP BY ALL
HAVING total_quantity IS NOT NULL
ORDER BY total_quantity DESC, product_id
LIMIT 10
