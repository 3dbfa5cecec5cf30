WITH rebuilt AS (SELECT * FROM first_customers(staged => staged_and_messages))
SELECT customer_id, COLUMNS('^customer_(first_name|last_name)$') AS "\1", age,
       COLUMNS('^customer_(email|country|postal_code)$') AS "\1",
       CASE WHEN customer_id NOT IN (SELECT customer_id FROM first_customers) THEN 'inserted'
            WHEN customer_id IN (SELECT customer_id FROM (FROM rebuilt EXCEPT FROM first_customers)) THEN 'replaced'
            ELSE 'kept' END AS change_type
FROM rebuilt
