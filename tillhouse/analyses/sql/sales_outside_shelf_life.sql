WITH dated AS (
    SELECT product_id, day, total,
           date_of(product_release_date) AS release_date, date_of(product_expiry_date) AS expiry_date
    FROM sales JOIN first_products USING (product_id)
)
SELECT product_id, release_date, expiry_date, count(*) AS sales_count,
       count(*) FILTER (day < release_date) AS early_sales,
       count(*) FILTER (day > expiry_date) AS expired_sales,
       (sum(total) FILTER (day < release_date OR day > expiry_date))::DOUBLE AS flagged_revenue
FROM dated
GROUP BY ALL
HAVING early_sales + expired_sales > 0
