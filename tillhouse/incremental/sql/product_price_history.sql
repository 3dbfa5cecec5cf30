WITH days AS (
    SELECT DISTINCT ON (product_id, day) product_id, day, price
    FROM readings(staged => staged_and_messages)
    WHERE product_id <> 0 AND day IS NOT NULL AND price IS NOT NULL
    GROUP BY product_id, day, price
    ORDER BY product_id, day, count(*) DESC, price
), changes AS (
    SELECT * FROM days QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY day)
)
SELECT product_id, row_number() OVER in_time::INTEGER AS version, price::DOUBLE AS price,
       day AS valid_from, lead(day) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY product_id ORDER BY day)
