-- Control totals of every table that a rebuild stores.
WITH stored (layer, table_name, amounts, rank_sum) AS (
              SELECT 'staging', 'typed_source', list(total::DECIMAL(28, 6)), NULL FROM readings
    UNION ALL SELECT 'star', 'fact_sales', list(total), NULL FROM sales
    UNION ALL SELECT 'star', 'dim_pet_type', list(NULL::DECIMAL), NULL FROM dim_pet_type
    UNION ALL SELECT 'star', 'dim_seller', list(NULL::DECIMAL), NULL FROM dim_seller
    UNION ALL SELECT 'star', 'dim_customer', list(NULL::DECIMAL), NULL FROM dim_customer
    UNION ALL SELECT 'star', 'dim_product_category', list(NULL::DECIMAL), NULL FROM dim_product_category
    UNION ALL SELECT 'star', 'dim_supplier', list(NULL::DECIMAL), NULL FROM dim_supplier
    UNION ALL SELECT 'star', 'dim_store', list(NULL::DECIMAL), NULL FROM dim_store
    UNION ALL SELECT 'star', 'dim_date', list(NULL::DECIMAL), NULL FROM dim_date
    UNION ALL SELECT 'star', 'dim_product', list(NULL::DECIMAL), NULL FROM dim_product
    UNION ALL SELECT 'reports', name, amounts::DECIMAL(24, 2)[], ranks FROM (
                  SELECT 'mart_sales_by_product', list(total_revenue), sum(revenue_rank) FROM mart_sales_by_product
        UNION ALL SELECT 'mart_sales_by_customer', list(total_revenue), sum(revenue_rank) FROM mart_sales_by_customer
        UNION ALL SELECT 'mart_customers_by_country', list(total_revenue), sum(country_rank) FROM mart_customers_by_country
        UNION ALL SELECT 'mart_sales_by_time', list(total_revenue), NULL FROM mart_sales_by_time
        UNION ALL SELECT 'mart_sales_by_store', list(total_revenue), sum(revenue_rank) FROM mart_sales_by_store
        UNION ALL SELECT 'mart_sales_by_supplier', list(total_revenue), sum(revenue_rank) FROM mart_sales_by_supplier
        UNION ALL SELECT 'mart_suppliers_by_country', list(total_revenue), sum(country_rank) FROM mart_suppliers_by_country
        UNION ALL SELECT 'mart_product_quality', list(total_revenue), sum(rating_rank) FROM mart_product_quality
    ) AS reports (name, amounts, ranks)
)
SELECT layer, table_name, coalesce(len(amounts), 0) AS row_count,
       coalesce(len(amounts) - list_count(amounts), 0) AS null_revenue_rows,
       list_sum(amounts)::DOUBLE AS revenue_sum, rank_sum::BIGINT AS rank_sum
FROM stored
