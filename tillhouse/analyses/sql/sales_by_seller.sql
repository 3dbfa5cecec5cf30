SELECT seller_id, min(concat(seller_first_name, ' ', seller_last_name)) AS seller_name,
       coalesce(min(seller_country), 'Unknown') AS country, count(*) AS total_orders,
       count(DISTINCT nullif(customer_id, 0)) AS customer_count,
       sum(total)::DOUBLE AS revenue, revenue / count(total) AS avg_basket,
       rank() OVER (ORDER BY sum(total) DESC) AS revenue_rank
FROM sales JOIN first_sellers USING (seller_id)
GROUP BY seller_id
