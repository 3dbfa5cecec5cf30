SELECT 'a' AS source, count(*) AS row_count FROM staging_a
UNION ALL
SELECT 'b', count(*) FROM staging_b
