WITH sent AS (
    SELECT product_id, arg_max(COLUMNS(['price', 'rating', 'reviews', 'message_id']), (sent_utc, message_id))
    FROM messages WHERE product_id <> 0 GROUP BY product_id
)
SELECT product_id, coalesce(sent.price, stored.price)::DOUBLE AS price,
       coalesce(sent.rating, stored.rating)::DOUBLE AS rating,
       coalesce(sent.reviews, stored.reviews) AS reviews, message_id AS last_message_id,
       CASE WHEN stored.product_id IS NULL THEN 'inserted'
            WHEN message_id IS NOT NULL THEN 'updated'
            ELSE 'kept' END AS change_type
FROM first_products AS stored FULL JOIN sent USING (product_id)
