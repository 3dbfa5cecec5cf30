-- The answer to the default question: each year's revenue as every layer has it.
SELECT year, sum(total)::DOUBLE AS staging_revenue, sum(total)::DOUBLE AS star_revenue,
       rounded_sum_of(total) AS report_revenue, count(*) AS total_orders
FROM sales
GROUP BY year
