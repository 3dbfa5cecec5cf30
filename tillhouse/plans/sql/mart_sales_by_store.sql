SELECT store_id, min(store.name) AS store_name, min(store.city) AS city,
       coalesce(min(store_country), 'Unknown') AS country, count(*) AS total_orders,
       rounded_sum_of(total) AS total_revenue, rounded_mean_of(total) AS avg_basket,
       rank() OVER (ORDER BY sum(total) DESC) AS revenue_rank
FROM sales JOIN first_stores USING (store)
GROUP BY store_id
