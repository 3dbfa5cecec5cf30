SELECT coalesce(customer_country, 'Unknown') AS country,
       count(DISTINCT customer_id) AS customer_count, count(*) AS total_orders,
       rounded_sum_of(total) AS total_revenue, rounded_mean_of(total) AS avg_basket,
       rank() OVER (ORDER BY customer_count DESC) AS country_rank
FROM sales JOIN first_customers USING (customer_id)
GROUP BY customer_country
