SELECT source, id, sale_date, total::DOUBLE AS total_price,
       CASE WHEN coalesce(sale_date, '') = '' THEN 'blank'
            WHEN regexp_full_match(sale_date, ' *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} *') THEN 'no_such_day'
            ELSE 'bad_format' END AS reason
FROM readings
WHERE day IS NULL
