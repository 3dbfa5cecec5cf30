SELECT customer_id, first.customer_email AS email, first.customer_country AS country,
       count(day) AS total_orders, (sum(total) FILTER (day IS NOT NULL))::DOUBLE AS revenue,
       max(day) AS last_sale_date
FROM messages JOIN first_customers(staged => distinct_messages) AS first USING (customer_id)
GROUP BY ALL
