SELECT column_name, (SELECT count(*) FROM staged) - count(text) AS null_rows,
       count(*) FILTER (text = '') AS empty_rows,
       min(length(nullif(text, '')))::INTEGER AS min_length,
       max(length(nullif(text, '')))::INTEGER AS max_length,
       count(DISTINCT nullif(text, '')) AS distinct_values
FROM sale_column_names
LEFT JOIN (UNPIVOT (FROM staged) ON COLUMNS(* EXCLUDE (source, id)) INTO NAME column_name VALUE text)
    USING (column_name)
WHERE column_name <> 'id'
GROUP BY column_name
