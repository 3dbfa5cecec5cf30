SELECT DISTINCT ON (product_id) COLUMNS('^product_'), price, rating, reviews, supplier,
       if(product_category <> '', product_category, 'N/A') AS category_name
FROM readings
WHERE product_id <> 0
ORDER BY product_id, id, product_name, product_category, product_price, product_weight,
         product_color, product_size, product_brand, product_material, product_description,
         product_rating, product_reviews, product_release_date, product_expiry_date,
         supplier_name, supplier_city
