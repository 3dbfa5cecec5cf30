SELECT 'b' AS source, * FROM staging_b
