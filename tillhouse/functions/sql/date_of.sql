CASE WHEN regexp_full_match($column, ' *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} *')
          AND NOT contains($column, '/0000')
     THEN try_strptime(trim($column, ' '), '%m/%d/%Y')::DATE END
