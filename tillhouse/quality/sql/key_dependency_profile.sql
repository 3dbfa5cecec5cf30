WITH details AS (
    SELECT replace(split_part(column_name, '_', 1), 'pet', 'customer') AS entity, column_name
    FROM sale_column_names
    WHERE NOT regexp_full_match(column_name, 'id|sale_.*|product_quantity|(store|supplier)_(name|city)')
    UNION ALL VALUES ('product', 'supplier_name'), ('product', 'supplier_city')
), keyed AS (
    SELECT MAP {'customer': nullif(customer_id, 0)::VARCHAR, 'seller': nullif(seller_id, 0)::VARCHAR,
                'product': nullif(product_id, 0)::VARCHAR, 'store': hex(store.name) || ' ' || store.city,
                'supplier': hex(supplier.name) || ' ' || supplier.city} AS keys,
           COLUMNS(lambda name: contains(name, '_') AND NOT suffix(name, '_id'))
    FROM readings
), counted AS (
    SELECT entity, column_name, keys[entity] AS key, text, count(*) AS uses
    FROM (UNPIVOT keyed ON COLUMNS(* EXCLUDE (keys)) INTO NAME column_name VALUE text)
    JOIN details USING (column_name)
    WHERE key IS NOT NULL AND text <> ''
    GROUP BY ALL
), per_key AS (
    SELECT entity, column_name, key, count(*) AS versions, sum(uses) - max(uses) AS minority
    FROM counted GROUP BY ALL
)
SELECT entity, column_name, count(key) AS key_count, count(*) FILTER (versions > 1) AS conflicting_keys,
       coalesce(sum(minority), 0)::BIGINT AS minority_rows
FROM details LEFT JOIN per_key USING (entity, column_name)
GROUP BY entity, column_name
