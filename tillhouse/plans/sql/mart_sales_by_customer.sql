SELECT customer_id, min(concat(customer_first_name, ' ', customer_last_name)) AS customer_name,
       coalesce(min(customer_country), 'Unknown') AS country, count(*) AS total_orders,
       rounded_sum_of(total) AS total_revenue, rounded_mean_of(total) AS avg_basket,
       rank() OVER (ORDER BY sum(total) DESC) AS revenue_rank
FROM sales JOIN first_customers USING (customer_id)
GROUP BY customer_id
