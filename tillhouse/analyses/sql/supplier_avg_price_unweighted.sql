SELECT supplier.name AS supplier_name, supplier.city, count(*) AS product_count,
       count(price) AS priced_products, rounded_mean_of(price) AS avg_price
FROM first_products
WHERE supplier IS NOT NULL
GROUP BY ALL
