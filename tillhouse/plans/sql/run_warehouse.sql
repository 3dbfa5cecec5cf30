SELECT layer, table_name, row_count, revenue_sum FROM table_totals(staged => staged_from_exports)
UNION ALL SELECT 'staging', 'staging_a', count(*), NULL FROM load_csv_nulls
UNION ALL SELECT 'staging', 'staging_b', count(*), NULL FROM load_csv_blanks
