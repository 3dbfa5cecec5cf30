WITH lines (table_name, length, member_id, label, report_rank, category_name, total_revenue, total_quantity) AS (
              SELECT 'mart_sales_by_product', 10, product_id, product_name, revenue_rank, category_name, total_revenue, total_quantity FROM mart_sales_by_product
    UNION ALL SELECT 'mart_sales_by_customer', 10, customer_id, customer_name, revenue_rank, NULL, total_revenue, NULL FROM mart_sales_by_customer
    UNION ALL SELECT 'mart_product_quality', 10, product_id, product_name, rating_rank, category_name, total_revenue, NULL FROM mart_product_quality
    UNION ALL SELECT 'mart_sales_by_store', 5, store_id, store_name, revenue_rank, NULL, total_revenue, NULL FROM mart_sales_by_store
    UNION ALL SELECT 'mart_sales_by_supplier', 5, supplier_id, supplier_name, revenue_rank, NULL, total_revenue, NULL FROM mart_sales_by_supplier
    UNION ALL SELECT 'mart_customers_by_country', NULL, NULL, country, country_rank, NULL, total_revenue, NULL FROM mart_customers_by_country
    UNION ALL SELECT 'mart_suppliers_by_country', NULL, NULL, supplier_country, country_rank, NULL, total_revenue, NULL FROM mart_suppliers_by_country
    UNION ALL SELECT 'mart_sales_by_time', NULL, year * 100 + month, period_type, NULL, NULL, total_revenue, NULL FROM mart_sales_by_time
)
SELECT table_name,
       row_number() OVER (PARTITION BY table_name ORDER BY report_rank, member_id, label, total_revenue) AS position,
       * EXCLUDE (table_name, length)
FROM lines
QUALIFY length IS NULL OR position <= length
