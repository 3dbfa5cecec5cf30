SELECT year, coalesce(sales.month, 0) AS month,
       if(sales.month IS NULL, 'yearly', 'monthly') AS period_type, count(*) AS total_orders,
       rounded_sum_of(total) AS total_revenue, rounded_mean_of(total) AS avg_order_value
FROM sales
GROUP BY year, ROLLUP (sales.month)
