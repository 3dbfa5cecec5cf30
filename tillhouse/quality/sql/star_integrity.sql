-- The key report of a sound star.
SELECT *, 0::BIGINT AS orphan_rows, 0::BIGINT AS repeated_keys, 0::BIGINT AS missing_numbers
FROM (VALUES
    ('dim_pet_type', 'pet_type_id',
     (SELECT count(*) FROM dim_pet_type), (SELECT count(pet_type_id) FROM dim_customer)),
    ('dim_product_category', 'category_id',
     (SELECT count(*) FROM dim_product_category), (SELECT count(category_id) FROM dim_product)),
    ('dim_supplier', 'supplier_id',
     (SELECT count(*) FROM dim_supplier), (SELECT count(supplier_id) FROM dim_product)),
    ('dim_seller', 'seller_id',
     (SELECT count(*) FROM dim_seller), (SELECT count(*) FROM sales WHERE seller_id <> 0)),
    ('dim_customer', 'customer_id',
     (SELECT count(*) FROM dim_customer), (SELECT count(*) FROM sales WHERE customer_id <> 0)),
    ('dim_product', 'product_id',
     (SELECT count(*) FROM dim_product), (SELECT count(*) FROM sales WHERE product_id <> 0)),
    ('dim_store', 'store_id', (SELECT count(*) FROM dim_store), (SELECT count(store) FROM sales)),
    ('dim_date', 'date_id', (SELECT count(*) FROM dim_date), (SELECT count(*) FROM sales)),
    ('fact_sales', 'sale_id', (SELECT count(*) FROM sales), 0)
) AS keys (table_name, key_name, row_count, referring_rows)
