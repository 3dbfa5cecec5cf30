SELECT * EXCLUDE (file_id) FROM export_rows
