SELECT run_number, table_name, row_count, revenue_sum
FROM (SELECT 1 AS run_number, * FROM table_totals(staged => staged_from_b)
      UNION ALL
      SELECT 2, * FROM table_totals)
WHERE layer <> 'staging'
