-- The typed source without row_id, whose order among equal ids is the job's own.
SELECT * EXCLUDE (source, sale_customer_id, sale_seller_id, sale_product_id, product_quantity,
                  store, supplier, day, quantity, total, age, price, rating, reviews)
         REPLACE (day AS sale_date, quantity AS sale_quantity, total::DOUBLE AS sale_total_price,
                  age AS customer_age, price::DOUBLE AS product_price,
                  rating::DOUBLE AS product_rating, reviews AS product_reviews,
                  coalesce(pet_category, '') AS pet_category,
                  coalesce(store_city, '') AS store_city,
                  coalesce(supplier_city, '') AS supplier_city)
FROM readings
