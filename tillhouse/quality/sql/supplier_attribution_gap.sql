WITH sides AS (
    SELECT first_products.supplier AS credited, readings.supplier AS named, total,
           unnest(list_distinct([credited, named])) AS party
    FROM readings LEFT JOIN first_products USING (product_id)
    WHERE day IS NOT NULL
)
SELECT party.name AS supplier_name, party.city,
       count(*) FILTER (credited = party) AS credited_sales,
       (sum(total) FILTER (credited = party))::DOUBLE AS credited_revenue,
       count(*) FILTER (named = party) AS named_sales,
       (sum(total) FILTER (named = party))::DOUBLE AS named_revenue,
       count(*) FILTER (credited = named) AS agreeing_sales
FROM sides
GROUP BY ALL
