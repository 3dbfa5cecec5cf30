SELECT category_name, calendar.month::INTEGER AS month,
       count(*) FILTER (sales.month = calendar.month) AS total_orders,
       coalesce(sum(total) FILTER (sales.month = calendar.month), 0)::DOUBLE AS revenue,
       (12 * coalesce(sum(total) FILTER (sales.month = calendar.month), 0))::DOUBLE
           / nullif(sum(total), 0)::DOUBLE AS seasonal_index
FROM sales JOIN first_products USING (product_id), unnest(range(1, 13)) AS calendar (month)
GROUP BY category_name, calendar.month
