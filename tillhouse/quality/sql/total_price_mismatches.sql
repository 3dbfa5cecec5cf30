WITH checked AS (
    SELECT seller_id, total - price::DECIMAL(28, 6) * quantity AS gap FROM readings WHERE day IS NOT NULL
)
SELECT seller_id, count(*) AS checked_sales, count(*) FILTER (gap < -0.01) AS under_sales,
       count(*) FILTER (gap > 0.01) AS over_sales, sum(gap)::DOUBLE AS net_gap
FROM checked
WHERE gap IS NOT NULL
GROUP BY seller_id
