WITH headers AS (
    SELECT file_id, fields AS header FROM export_records WHERE record = 0
), judged AS (
    SELECT file_id, record,
           list_sort(header) = (SELECT list(column_name ORDER BY column_name) FROM sale_column_names) AS header_fits,
           fields[if(source = 'b', list_position(header, 'id'), 1)] AS id,
           len(fields) <> 50
               OR (id <> '' AND (NOT regexp_full_match(id, '[+-]?[0-9]+') OR try_cast(id AS BIGINT) IS NULL)) AS bad
    FROM export_records JOIN headers USING (file_id) JOIN csv_files USING (file_id)
    WHERE record > 0
), files AS (
    SELECT file_id, count(*) AS records, bool_and(header_fits) AS header_fits,
           count(*) FILTER (bad) AS faults, min(record) FILTER (bad) AS first_fault
    FROM judged GROUP BY file_id
)
SELECT file_id, source,
       CASE WHEN source NOT IN ('a', 'b') THEN 'unknown_source'
            WHEN content IS NULL THEN 'missing'
            WHEN records IS NULL THEN 'empty'
            WHEN source = 'b' AND NOT header_fits THEN 'bad_header'
            WHEN faults > 0 THEN 'bad_record'
            ELSE 'ok' END AS status,
       coalesce(records, 0) AS record_count,
       if(status = 'bad_record', faults, NULL) AS bad_records,
       if(status = 'bad_record', first_fault, NULL) AS first_bad_record
FROM csv_files LEFT JOIN files USING (file_id)
