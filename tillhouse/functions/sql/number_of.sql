CASE WHEN regexp_full_match($column, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
     THEN try_cast(trim($column, ' ') AS DECIMAL(18, 6)) END
