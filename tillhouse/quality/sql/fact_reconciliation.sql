WITH fates AS (
    SELECT total, day IS NOT NULL AS dated, MAP {
        'staged': true,
        'fact': dated,
        'product_reports': if(dated, product_id <> 0, NULL),
        'customer_reports': if(dated, customer_id <> 0, NULL),
        'store_report': if(dated, store IS NOT NULL, NULL),
        'supplier_reports': if(dated, first_products.supplier IS NOT NULL, NULL)} AS kept
    FROM readings LEFT JOIN first_products USING (product_id)
)
SELECT stage,
       count(*) FILTER (kept[stage]) AS kept_rows,
       coalesce(sum(total) FILTER (kept[stage]), 0)::DOUBLE AS kept_amount,
       count(*) FILTER (NOT kept[stage]) AS lost_rows,
       coalesce(sum(total) FILTER (NOT kept[stage]), 0)::DOUBLE AS lost_amount
FROM unnest(['staged', 'fact', 'product_reports', 'customer_reports', 'store_report',
             'supplier_reports']) AS stages (stage)
LEFT JOIN fates ON true
GROUP BY stage
