SELECT DISTINCT dense_rank() OVER (ORDER BY sales.day)::INTEGER AS date_id, sales.day AS full_date,
       dayofmonth(sales.day)::INTEGER AS day, month, year, (month + 2) // 3 AS quarter
FROM sales
