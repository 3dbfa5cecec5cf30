WITH years AS (
    SELECT product_id, year, count(*) AS orders, sum(total) AS amount
    FROM sales WHERE total IS NOT NULL AND product_id <> 0 GROUP BY product_id, year
), compared AS (
    SELECT product_id, year, now.amount AS new, prior.amount AS old,
           (now.orders - prior.orders) * (prior.amount * 1000000)::HUGEINT AS millionths,
           (sign(millionths) * ((2 * abs(millionths) + prior.orders) // (2 * prior.orders)))::DECIMAL(30, 0)
               * 0.000001 AS volume
    FROM years AS now FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM years) AS prior USING (product_id, year)
)
SELECT year, category_name, coalesce(sum(old), 0)::DOUBLE AS prior_year_revenue,
       coalesce(sum(new) FILTER (old IS NULL), 0)::DOUBLE AS new_products,
       coalesce(sum(-old) FILTER (new IS NULL), 0)::DOUBLE AS lost_products,
       coalesce(sum(volume), 0)::DOUBLE AS order_count_effect,
       coalesce(sum(new - old - volume), 0)::DOUBLE AS order_value_effect,
       coalesce(sum(new), 0)::DOUBLE AS revenue
FROM compared JOIN first_products USING (product_id)
WHERE year > (SELECT min(year) FROM years) AND year <= (SELECT max(year) FROM years)
GROUP BY year, category_name
