WITH own (table_name, key_name) AS (
    VALUES ('dim_pet_type', 'pet_type_id'), ('dim_seller', 'seller_id'), ('dim_customer', 'customer_id'),
           ('dim_product_category', 'category_id'), ('dim_supplier', 'supplier_id'), ('dim_store', 'store_id'),
           ('dim_date', 'date_id'), ('dim_product', 'product_id'), ('fact_sales', 'sale_id')
), pointers AS (
    SELECT key_name, row_key
    FROM (SELECT * EXCLUDE (line_id, row_key) FROM restored_star_keys)
         UNPIVOT (row_key FOR key_name IN (COLUMNS('_id$')))
    WHERE table_name = CASE WHEN key_name = 'pet_type_id' THEN 'dim_customer'
                            WHEN key_name IN ('category_id', 'supplier_id') THEN 'dim_product'
                            ELSE 'fact_sales' END
      AND NOT (row_key = 0 AND key_name IN ('customer_id', 'seller_id', 'product_id'))
), held AS (
    SELECT key_name, row_key, count(*) AS copies FROM restored_star_keys JOIN own USING (table_name) GROUP BY ALL
)
SELECT table_name, key_name,
       (SELECT coalesce(sum(copies), 0)::BIGINT FROM held WHERE key_name = own.key_name) AS row_count,
       (SELECT count(*) FROM pointers WHERE key_name = own.key_name) AS referring_rows,
       (SELECT count(*) FROM pointers ANTI JOIN held USING (key_name, row_key)
        WHERE key_name = own.key_name) AS orphan_rows,
       (SELECT count(*) FROM held WHERE key_name = own.key_name AND copies > 1) AS repeated_keys,
       (SELECT coalesce(max(row_key) - count(*), 0) FROM held
        WHERE key_name = own.key_name AND row_key > 0
          AND key_name NOT IN ('customer_id', 'seller_id', 'product_id')) AS missing_numbers
FROM own
