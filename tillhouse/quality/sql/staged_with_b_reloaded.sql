SELECT * FROM staging_a UNION ALL SELECT * FROM load_csv_blanks
