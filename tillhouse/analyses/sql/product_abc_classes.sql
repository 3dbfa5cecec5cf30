WITH earning AS (
    SELECT product_id, sum(total) AS amount, sum(sum(total)) OVER () AS overall,
           sum(sum(total)) OVER (ORDER BY sum(total) DESC, product_id) AS through
    FROM sales WHERE product_id <> 0 GROUP BY product_id HAVING amount > 0
)
SELECT product_id, amount::DOUBLE AS revenue, through::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN through - amount < overall * 0.8 THEN 'A'
            WHEN through - amount < overall * 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM earning
