WITH observed AS (
    SELECT rating::DOUBLE AS stars, count(*) AS orders, sum(quantity) AS units
    FROM sales JOIN first_products USING (product_id)
    WHERE rating IS NOT NULL
    GROUP BY product_id, rating
)
SELECT count(*) AS product_count, nullif(corr(stars, orders), 'NaN') AS corr_sales,
       nullif(corr(stars, units), 'NaN') AS corr_quantity
FROM observed
