WITH labelled AS (
    SELECT year AS sold_in, coalesce(category_name, 'N/A') AS category,
           coalesce(store_country, 'Unknown') AS land, customer_id, total
    FROM sales LEFT JOIN first_products USING (product_id) LEFT JOIN first_stores USING (store)
)
SELECT grouping(sold_in, category, land)::INTEGER AS rolled_up, coalesce(sold_in, 0) AS year,
       coalesce(category, '*') AS category_name, coalesce(land, '*') AS country,
       count(*) AS total_orders, count(DISTINCT nullif(customer_id, 0)) AS customer_count,
       sum(total)::DOUBLE AS revenue
FROM labelled
GROUP BY CUBE (sold_in, category, land)
HAVING total_orders > 0
