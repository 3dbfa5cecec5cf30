WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(day))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS size
    FROM sales WHERE customer_id <> 0 GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, day)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, size AS cohort_size,
       active_customers / size AS retention, sum(total)::DOUBLE AS revenue
FROM sales JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, size
