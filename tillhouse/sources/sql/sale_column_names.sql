SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE SELECT * FROM staging_a)
