CASE WHEN regexp_full_match($column, ' *[+-]?[0-9]+ *')
     THEN try_cast(trim($column, ' ') AS INTEGER) END
