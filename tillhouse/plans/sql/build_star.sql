SELECT dense_rank() OVER (ORDER BY day)::INTEGER AS date_id, day AS full_date,
       customer_id, customer_country, nullif(customer_pet_type, '') AS pet_type,
       seller_id, seller_country,
       product_id, product_name, nullif(product_category, '') AS category_name,
       supplier.name AS supplier_name, supplier_country,
       store_id, store.name AS store_name, store_country,
       quantity, total::DOUBLE AS total_price
FROM sales
LEFT JOIN first_customers USING (customer_id)
LEFT JOIN first_sellers USING (seller_id)
LEFT JOIN first_products USING (product_id)
LEFT JOIN first_suppliers USING (supplier)
LEFT JOIN first_stores USING (store)
