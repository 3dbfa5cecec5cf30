SELECT year, month, period_type, total_orders,
       total_orders - coalesce(staged_orders, 0) AS added_orders, total_revenue, avg_order_value
FROM mart_sales_by_time(staged => staged_and_messages)
LEFT JOIN (SELECT year, month, total_orders AS staged_orders FROM mart_sales_by_time) USING (year, month)
