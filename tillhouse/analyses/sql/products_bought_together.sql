WITH contents AS (
    SELECT dense_rank() OVER (ORDER BY customer_id, store, day) AS basket, product_id,
           count(*) OVER (PARTITION BY product_id) AS baskets
    FROM sales
    WHERE customer_id <> 0 AND product_id <> 0 AND store IS NOT NULL
    GROUP BY customer_id, store, day, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
       pair_baskets / a.baskets AS confidence_a, pair_baskets / b.baskets AS confidence_b,
       pair_baskets * (SELECT max(basket) FROM contents) / (a.baskets * b.baskets) AS lift
FROM contents AS a JOIN contents AS b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY product_a, product_b, a.baskets, b.baskets
HAVING pair_baskets >= 3
