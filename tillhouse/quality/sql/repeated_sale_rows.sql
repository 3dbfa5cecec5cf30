WITH filled AS (
    SELECT coalesce(id, 0) AS id, coalesce(COLUMNS(* EXCLUDE (id)), '') FROM staged
), sets AS (
    SELECT * EXCLUDE (source), count(*) FILTER (source = 'a') AS copies_a,
           count(*) FILTER (source = 'b') AS copies_b
    FROM filled GROUP BY ALL
)
SELECT id, sale_date, sale_customer_id, sale_product_id, sale_total_price, copies_a, copies_b
FROM sets
WHERE copies_a + copies_b > 1
