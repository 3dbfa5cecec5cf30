WITH periods AS (
    SELECT year, coalesce(sales.month, 0) AS month, sum(total) AS amount
    FROM sales GROUP BY year, ROLLUP (sales.month)
)
SELECT now.year, now.month, now.amount::DOUBLE AS revenue, prior.amount::DOUBLE AS prior_year_revenue,
       (now.amount - prior.amount)::DOUBLE / nullif(abs(prior_year_revenue), 0) AS change_ratio,
       (SELECT sum(total)::DOUBLE FROM sales
        WHERE sales.year = now.year AND (sales.month <= now.month OR now.month = 0)) AS revenue_to_date
FROM periods AS now
LEFT JOIN periods AS prior ON prior.year = now.year - 1 AND prior.month = now.month
