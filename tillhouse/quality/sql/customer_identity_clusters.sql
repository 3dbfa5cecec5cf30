WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id, lower(trim(customer_email, ' ')) AS address
    FROM readings WHERE customer_id <> 0 AND contains(customer_email, '@')
), reachable (customer_id, other) AS (
    SELECT customer_id, customer_id FROM first_customers
    UNION
    SELECT reachable.customer_id, far.customer_id
    FROM reachable
    JOIN addresses AS near ON near.customer_id = reachable.other
    JOIN addresses AS far USING (address)
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY customer_id
