WITH visits AS (
    SELECT customer_id, day, (day - lag(day) OVER (PARTITION BY customer_id ORDER BY day))::INTEGER AS gap
    FROM sales WHERE customer_id <> 0 GROUP BY customer_id, day
)
SELECT customer_id, count(*) AS purchase_days, max(day) AS last_sale_date,
       median(gap)::DOUBLE AS median_gap, max(gap) AS max_gap, arg_max(gap, day) AS last_gap
FROM visits
GROUP BY customer_id
HAVING purchase_days > 1
