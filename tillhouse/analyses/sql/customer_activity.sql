SELECT customer_id, ((SELECT max(day) FROM sales) - max(day))::INTEGER AS recency_days,
       count(*) AS total_orders, coalesce(sum(total), 0)::DOUBLE AS spending
FROM sales
WHERE customer_id <> 0
GROUP BY customer_id
