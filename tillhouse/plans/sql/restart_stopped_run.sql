SELECT table_name, if(table_name = 'fact_sales' OR layer = 'reports', 2, 1) AS attempt, row_count,
       if(attempt = 2, revenue_sum, NULL) AS revenue_sum
FROM table_totals
