WITH days AS (
    SELECT day, row_number() OVER (ORDER BY min(batch), day)::INTEGER AS date_id
    FROM (SELECT day, 1 AS batch FROM sales UNION ALL SELECT day, 2 FROM messages)
    WHERE day IS NOT NULL
    GROUP BY day
)
SELECT (SELECT count(*) FROM sales) + row_number() OVER (ORDER BY message_id) AS sale_id, message_id,
       date_id, day AS full_date, customer_id, seller_id, product_id, store_id, quantity,
       total::DOUBLE AS total_price
FROM messages JOIN days USING (day) LEFT JOIN grown_stores USING (store)
