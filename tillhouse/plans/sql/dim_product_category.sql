SELECT DISTINCT dense_rank() OVER (ORDER BY product_category)::INTEGER AS category_id,
       product_category AS category_name
FROM staged
WHERE product_category <> ''
