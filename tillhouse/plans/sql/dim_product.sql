SELECT product_id, product_name AS name,
       (SELECT category_id FROM dim_product_category AS category
        WHERE category.category_name = product_category) AS category_id,
       supplier_id, price::DOUBLE AS price,
       COLUMNS('^product_(weight|color|size|brand|material|description)$') AS "\1",
       rating::DOUBLE AS rating, reviews, COLUMNS('^product_(.*_date)$') AS "\1"
FROM first_products LEFT JOIN first_suppliers USING (supplier)
