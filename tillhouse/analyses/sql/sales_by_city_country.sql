WITH placed AS (
    SELECT coalesce(store_country, 'Unknown') AS land, store.city AS town, store, total
    FROM sales JOIN first_stores USING (store)
)
SELECT CASE WHEN land IS NULL THEN 'total' WHEN town IS NULL THEN 'country' ELSE 'city' END AS grain,
       coalesce(land, '*') AS country, coalesce(town, '*') AS city,
       count(DISTINCT store) AS store_count, count(*) AS total_orders, sum(total)::DOUBLE AS revenue,
       revenue / (SELECT nullif(sum(total), 0)::DOUBLE FROM placed) AS revenue_share
FROM placed
GROUP BY ROLLUP (land, town)
HAVING total_orders > 0
