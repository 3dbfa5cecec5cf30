SELECT product_id, product_name, category_name,
       rounded_sum_of(total) AS total_revenue, sum(quantity)::BIGINT AS total_quantity,
       round(coalesce(rating, 0), 2)::DOUBLE AS avg_rating, coalesce(reviews, 0) AS total_reviews,
       rank() OVER (ORDER BY sum(total) DESC) AS revenue_rank
FROM sales JOIN first_products USING (product_id)
GROUP BY product_id, product_name, category_name, rating, reviews
