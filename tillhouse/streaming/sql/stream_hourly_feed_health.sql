SELECT date_trunc('hour', sent_utc) AS hour_start, source, sum(copies)::BIGINT AS deliveries,
       count(*) AS messages, count(*) FILTER (day IS NULL) AS undated_messages,
       count(*) FILTER (days_late > 7) AS late_messages,
       (sum(total) FILTER (day IS NOT NULL))::DOUBLE AS revenue
FROM messages JOIN (SELECT message_id, count(*) AS copies FROM sale_feed GROUP BY ALL) USING (message_id)
GROUP BY ALL
