SELECT 'a' AS source, * FROM staging_a
UNION ALL
SELECT 'b', * FROM staging_b
