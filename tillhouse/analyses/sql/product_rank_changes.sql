WITH ranked AS (
    SELECT year, product_id, sum(total)::DOUBLE AS revenue,
           rank() OVER (PARTITION BY year ORDER BY sum(total) DESC) AS revenue_rank
    FROM sales WHERE product_id <> 0 GROUP BY year, product_id
)
SELECT now.*, prior.revenue_rank AS previous_rank, previous_rank - now.revenue_rank AS places_gained
FROM ranked AS now
LEFT JOIN ranked AS prior ON prior.product_id = now.product_id AND prior.year = now.year - 1
