WITH months AS (SELECT store, year, month, sum(total) AS amount FROM sales GROUP BY ALL)
SELECT now.year, month, count(*) AS store_count, sum(now.amount)::DOUBLE AS revenue,
       sum(prior.amount)::DOUBLE AS prior_year_revenue,
       (sum(now.amount) - sum(prior.amount))::DOUBLE / nullif(abs(prior_year_revenue), 0) AS change_ratio
FROM months AS now JOIN months AS prior USING (store, month)
WHERE prior.year = now.year - 1
GROUP BY now.year, month
