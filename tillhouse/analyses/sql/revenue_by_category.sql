SELECT category_name, count(DISTINCT product_id) AS product_count, count(*) AS total_orders,
       sum(quantity)::BIGINT AS total_quantity, sum(total)::DOUBLE AS revenue,
       revenue / nullif(sum(sum(total)) OVER (), 0)::DOUBLE AS revenue_share
FROM sales JOIN first_products USING (product_id)
GROUP BY category_name
