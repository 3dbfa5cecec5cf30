SELECT *, false AS is_new FROM first_stores
UNION ALL
SELECT * REPLACE (((SELECT count(*) FROM first_stores) + row_number() OVER (ORDER BY store))::INTEGER AS store_id), true
FROM first_stores(staged => distinct_messages) AS sent ANTI JOIN first_stores USING (store)
