SELECT file_id, source, count(*) AS row_count, count(day) AS dated_rows,
       (sum(total) FILTER (day IS NOT NULL))::DOUBLE AS revenue
FROM readings(staged => export_rows)
GROUP BY file_id, source
