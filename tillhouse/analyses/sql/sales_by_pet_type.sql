SELECT customer_pet_type AS pet_type, category_name, count(DISTINCT customer_id) AS customer_count,
       count(*) AS total_orders, sum(total)::DOUBLE AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY customer_pet_type) AS order_share
FROM sales JOIN first_customers USING (customer_id) JOIN first_products USING (product_id)
WHERE customer_pet_type <> ''
GROUP BY customer_pet_type, category_name
