WITH months AS (
    SELECT year, month, sum(total) AS amount,
           max(sum(total)) OVER (ORDER BY year * 12 + month RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS previous
    FROM sales GROUP BY year, month
)
SELECT year, month, amount::DOUBLE AS revenue, previous::DOUBLE AS previous_revenue,
       (amount - previous)::DOUBLE AS revenue_change,
       revenue_change / nullif(abs(previous_revenue), 0) AS change_ratio
FROM months
