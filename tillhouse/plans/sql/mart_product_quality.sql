SELECT product_id, product_name, category_name,
       coalesce(product.rating, 0)::DOUBLE AS rating, coalesce(product.reviews, 0) AS reviews,
       sales_count, total_revenue,
       rank() OVER (ORDER BY coalesce(product.rating, 0) DESC) AS rating_rank
FROM first_products AS product
JOIN (SELECT product_id, count(*) AS sales_count, rounded_sum_of(total) AS total_revenue
      FROM sales GROUP BY product_id) USING (product_id)
