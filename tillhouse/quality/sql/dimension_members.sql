-- The members of all dimensions. Among their details, a reference is the member that it points at.
SELECT * FROM (
              SELECT 'dim_pet_type', pet_type, pet_category, pet_type_id, '{}'::JSON FROM dim_pet_type
    UNION ALL SELECT 'dim_product_category', category_name, '', category_id, '{}' FROM dim_product_category
    UNION ALL SELECT 'dim_date', full_date::VARCHAR, '', date_id, '{}' FROM dim_date
    UNION ALL SELECT 'dim_seller', seller_id::VARCHAR, '', seller_id, to_json(dim_seller) FROM dim_seller
    UNION ALL SELECT 'dim_store', name, city, store_id,
                     json_merge_patch(to_json(dim_store), '{"store_id": null}') FROM dim_store
    UNION ALL SELECT 'dim_supplier', name, city, supplier_id,
                     json_merge_patch(to_json(dim_supplier), '{"supplier_id": null}') FROM dim_supplier
    UNION ALL SELECT 'dim_customer', customer_id::VARCHAR, '', customer_id, to_json(linked) FROM (
        SELECT dim_customer.* REPLACE ([pet_type, pet_category] AS pet_type_id)
        FROM dim_customer LEFT JOIN dim_pet_type USING (pet_type_id)) AS linked
    UNION ALL SELECT 'dim_product', product_id::VARCHAR, '', product_id, to_json(linked) FROM (
        SELECT dim_product.* REPLACE (category_name AS category_id, [dim_supplier.name, city] AS supplier_id)
        FROM dim_product LEFT JOIN dim_product_category USING (category_id)
        LEFT JOIN dim_supplier USING (supplier_id)) AS linked
) AS members (table_name, key_1, key_2, id, details)
