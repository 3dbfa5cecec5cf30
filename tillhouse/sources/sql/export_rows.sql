-- The rows of every accepted file. A row without values lends its column names to the fields.
WITH named AS (
    SELECT file_id, source,
           if(source = 'a',
              map((SELECT list(column_name ORDER BY place) FROM sale_column_names),
                  list_transform(data.fields, lambda field: nullif(field, ''))),
              map(header.fields, data.fields)) AS fields
    FROM validate_csv_files
    JOIN export_records AS data USING (file_id)
    JOIN export_records AS header USING (file_id)
    WHERE status = 'ok' AND data.record > 0 AND header.record = 0
)
SELECT file_id, source,
       if(fields['id'] = '', '0', fields['id'])::BIGINT AS id,
       fields[alias(COLUMNS(blank.* EXCLUDE (id)))] AS "\0"
FROM named LEFT JOIN staging_a AS blank ON false
