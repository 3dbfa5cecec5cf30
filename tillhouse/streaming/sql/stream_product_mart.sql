WITH figures AS (
    SELECT product_id, count(*) AS sales_count, sum(quantity)::BIGINT AS total_quantity,
           sum(total)::DOUBLE AS revenue
    FROM messages WHERE day IS NOT NULL AND product_id <> 0 GROUP BY product_id
)
SELECT product_id, stored.product_id IS NOT NULL AS in_dimension, product_name,
       coalesce(stored.category_name, 'N/A') AS category_name, sales_count, total_quantity, revenue
FROM figures LEFT JOIN first_products AS stored USING (product_id)
