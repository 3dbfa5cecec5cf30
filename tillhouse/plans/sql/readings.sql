-- Each staged row with its raw text, and beside it the values that the text stands for.
SELECT *,
       coalesce(integer_of(sale_customer_id), 0) AS customer_id,
       coalesce(integer_of(sale_seller_id), 0) AS seller_id,
       coalesce(integer_of(sale_product_id), 0) AS product_id,
       CASE WHEN store_name <> '' THEN {name: store_name, city: coalesce(store_city, '')} END AS store,
       CASE WHEN supplier_name <> '' THEN {name: supplier_name, city: coalesce(supplier_city, '')} END AS supplier,
       date_of(sale_date) AS day,
       integer_of(sale_quantity) AS quantity,
       number_of(sale_total_price) AS total,
       integer_of(customer_age) AS age,
       number_of(product_price) AS price,
       number_of(product_rating) AS rating,
       integer_of(product_reviews) AS reviews
FROM staged
