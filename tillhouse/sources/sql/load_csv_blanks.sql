SELECT * EXCLUDE (file_id, source) FROM export_rows WHERE source = 'b'
