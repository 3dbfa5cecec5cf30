WITH cells AS (
    SELECT source, column_name, text, coalesce(text, '') = '' AS blank,
           CASE WHEN column_name = 'sale_date' THEN date_of(text) IS NOT NULL
                WHEN column_name IN ('product_price', 'sale_total_price', 'product_rating')
                    THEN number_of(text) IS NOT NULL
                ELSE integer_of(text) IS NOT NULL END AS valid,
           count(*) OVER (PARTITION BY source, column_name, text) AS uses
    FROM staged UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        sale_customer_id, sale_seller_id, sale_product_id, customer_age, sale_quantity,
        product_reviews, product_price, sale_total_price, product_rating, sale_date))
)
SELECT source, column_name, count(*) FILTER (blank) AS blank_rows, count(*) FILTER (valid) AS valid_rows,
       count(*) FILTER (NOT blank AND NOT valid) AS invalid_rows,
       first(text ORDER BY uses DESC, text) FILTER (NOT blank AND NOT valid) AS commonest_invalid
FROM cells
GROUP BY source, column_name
