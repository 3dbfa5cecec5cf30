SELECT 'a' AS source, * FROM staging_a
UNION ALL BY NAME SELECT 'b' AS source, * FROM staging_b
UNION ALL BY NAME SELECT * FROM distinct_messages
